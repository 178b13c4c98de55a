"""Packing documents into sequences of one size with little padding.

The plan is made on the histogram of lengths, not on documents: lengths are
placed longest first, each into the sequences that are shortest so far, and
sequences that look alike are one pattern with a count.  A length that no
longer fits fills its sequence up and goes on as a shorter one, so that all
sequences but one end up full.  Documents find their places by their rank
among documents of equal length.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.text_arrays import slices
from carelake.llm.tokens import encode, forget_words
from carelake.store import keep

PIECE = "array<struct<start:int,length:int,sequence:long,offset:int>>"


def plan_sequences(counts: dict[int, int], size: int) -> list[tuple[int, int, int, list[tuple[int, int, int, int]]]]:
    """Places for ``counts[length]`` items of each length, all shorter than ``size``.

    Rows are ``length, lo, hi, pieces``: the items of that length and rank
    ``lo`` to ``hi`` (exclusive) each have the same ``pieces`` of ``start,
    length, sequence, offset``; ``sequence`` is that of the item ``lo``, the next
    item's is one higher.
    """
    total = sum(length * n for length, n in counts.items())
    patterns = [(0, 0, -(-total // size))] if total else []  # filled so far, first sequence, how many
    waiting = defaultdict(list)  # by length: origin, rank range, start in the item
    for length, n in counts.items():
        waiting[length].append((length, 0, n, 0))
    placed = defaultdict(list)
    for length in range(size - 1, 0, -1):
        for origin, lo, hi, start in waiting.pop(length, []):
            while lo < hi:
                filled, first, n = heapq.heappop(patterns)
                now, part = min(n, hi - lo), min(length, size - filled)
                placed[origin].append((lo, lo + now, start, part, first, filled))
                if part < length:
                    waiting[length - part].append((origin, lo, lo + now, start + part))
                if filled + part < size:
                    heapq.heappush(patterns, (filled + part, first, now))
                if now < n:
                    heapq.heappush(patterns, (filled, first + now, n - now))
                lo += now
    rows = []
    for length, found in placed.items():
        edges = sorted({e for lo, hi, *_ in found for e in (lo, hi)})
        at = {e: i for i, e in enumerate(edges)}
        pieces = [[] for _ in edges]
        for lo, hi, start, part, first, filled in sorted(found, key=lambda x: x[2]):
            for i in range(at[lo], at[hi]):
                pieces[i].append((start, part, first + edges[i] - lo, filled))
        rows += [(length, lo, hi, p) for lo, hi, p in zip(edges, edges[1:], pieces)]
    return rows


def _lengths(docs: DataFrame, tokenizer: str, end_id: int, key: str, text: str, size: int) -> DataFrame:
    """Each row's ids (compressed), their number, and its rank within its shard: among equal remainders, and in full sequences."""
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, seen, full = TaskContext.get().partitionId(), np.zeros(size, np.int64), 0
        compressor = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            for part in slices(batch, "text"):
                found, dtype = encode(part.column("text"), tokenizer, end_id)
                n = np.array([len(x) // dtype.itemsize for x in found])
                rest, whole = n % size, n // size
                order = np.argsort(rest, kind="stable")
                ordered = rest[order]
                rank = np.empty(len(n), np.int64)
                rank[order] = np.arange(len(n)) - np.searchsorted(ordered, ordered) + seen[ordered]
                seen += np.bincount(rest, minlength=size)
                before = full + np.cumsum(whole) - whole
                full += int(whole.sum())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([shard] * len(n), pa.int32()), part.column("key"), pa.array(n), pa.array(rest.astype(np.int32)),
                        pa.array(rank), pa.array(before), pa.array([dtype.itemsize] * len(n), pa.int32()),
                        pa.array([compressor.compress(x) for x in found], pa.binary()),
                    ],
                    ["shard", "key", "n", "rest", "rank", "full", "width", "ids"],
                )
        forget_words(tokenizer)

    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
    return rows.mapInArrow(run, f"shard int, key {kind}, n long, rest int, rank long, full long, width int, ids binary")


def pack(
    docs: DataFrame, tokenizer: str, end_id: int, size: int = 2048, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key, start, length, ids, doc_tokens, sequence_id, offset`` of each piece of each row.

    A document is its ids by ``tokenizer`` (the content of a tokenizer file) and
    then ``end_id``; ``ids`` are a piece's, as little-endian unsigned 32-bit
    numbers.  A document of ``size`` ids or more fills sequences of its own and
    only the rest is packed.  A NULL text counts as empty, so it packs its
    ``end_id`` alone; repeated rows are packed each on its own.  Sequences are
    numbered from 0 without gaps.
    """
    spark = docs.sparkSession
    tokens = keep(_lengths(docs, tokenizer, end_id, key, text, size), "packing")
    kind = tokens.schema["key"].dataType.simpleString()
    shards = keep(tokens.groupBy("shard", "rest").agg(F.count("*").alias("items"), F.sum(F.floor(F.col("n") / size)).alias("whole")), "packing")
    counts = {r.rest: r.items for r in shards.groupBy("rest").agg(F.sum("items").alias("items")).collect()}  # one row a length
    counts.pop(0, None)
    packed = -(-sum(length * n for length, n in counts.items()) // size)

    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    whole = shards.groupBy("shard").agg(F.sum("whole").alias("whole")).select(
        "shard", (F.coalesce(F.sum("whole").over(earlier), F.lit(0)) + packed).alias("full_base")
    )
    bases = shards.select(
        "shard", "rest", F.coalesce(F.sum("items").over(earlier.partitionBy("rest")), F.lit(0)).alias("rank_base")
    )
    bases = keep(bases.join(whole, "shard"), "packing")
    # A few rows for each length below ``size``, however many documents there are.
    plan = spark.createDataFrame(plan_sequences(counts, size), f"rest int, lo long, hi long, pieces {PIECE}")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor()
        # Ids grow several times when expanded, so only a few documents are at a time.
        for part in (p for batch in batches for p in slices(batch, "ids", 1 << 18)):
            out = []
            for r in part.to_pylist():
                ids = np.frombuffer(expand.decompress(r["ids"]), f"<u{r['width']}").astype("<u4").tobytes()
                n, tail = r["n"], r["n"] - r["rest"]
                places = [(s, size, r["full"] + s // size, 0) for s in range(0, tail, size)]
                places += [(tail + p["start"], p["length"], p["sequence"] + r["nth"], p["offset"]) for p in r["pieces"] or []]
                out += [(r["key"], s, m, ids[4 * s : 4 * (s + m)], n, q, o) for s, m, q, o in places]
            columns = zip(*out) if out else [[]] * len(fields)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types(part))], fields)

    def types(batch: pa.RecordBatch) -> list[pa.DataType]:
        return [batch.column("key").type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

    fields = ["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    ranked = tokens.join(bases, ["shard", "rest"]).withColumn("place", F.col("rank") + F.col("rank_base"))
    plan = F.broadcast(plan.withColumnRenamed("rest", "of"))
    matched = ranked.join(plan, (F.col("rest") == F.col("of")) & (F.col("place") >= F.col("lo")) & (F.col("place") < F.col("hi")), "left")
    rows = matched.select(
        "key", "n", "rest", "width", "ids", (F.col("full") + F.col("full_base")).alias("full"),
        (F.col("place") - F.col("lo")).alias("nth"), "pieces",
    )
    found = rows.mapInArrow(
        cut, f"key {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )
    return found.withColumnRenamed("key", key)
