"""Removing long passages that occur more than once, exactly and across all documents.

A passage is any string of ``length`` bytes.  Documents are cut into stretches
so that equal passages surely lie in stretches with the same mark: the mark is
the smallest hash of a short piece within the passage, and a stretch is all
passages that share the place of theirs.  Stretches that are copies of each
other are settled by counting.  Different stretches with one mark are sorted by
their suffixes, shard by shard, and neighbours with a common prefix of
``length`` bytes are repeats.  A mark with too many of them for one shard is
split by passage instead: equal passages have their mark at the same distance,
so Spark counts them by that and a hash, over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.induced_sort import common_prefixes, suffix_array
from carelake.llm.text_arrays import range_hashes, slices, utf8
from carelake.store import keep

#: A mark is the hash of a piece of this share of a passage. Shorter pieces give fewer stretches but more chance agreements.
PIECE = 1 / 4
#: Bytes of stretches sorted together, but for the last mark's.
SHARD = 4 << 20
#: Bytes of different stretches with one mark above which their passages are counted, not sorted.
FREQUENT = 1 << 20
ROW = ["key", "copy"]


def _marks(data: np.ndarray, length: int) -> np.ndarray:
    """For each place where a passage begins, that of its piece with the smallest hash; of equals the first."""
    piece = int(length * PIECE)
    ranked = np.empty(len(data) - piece + 1, np.uint64)
    for a in range(0, len(ranked), 1 << 17):  # a part at a time, as hashing takes ten times its memory
        places = np.arange(min(1 << 17, len(ranked) - a))
        ranked[a : a + len(places)] = range_hashes(data[a : a + len(places) + piece - 1], places, places + piece)
    bits = np.uint64(int(len(data)).bit_length())
    ranked >>= bits
    ranked <<= bits
    ranked |= np.arange(len(ranked), dtype=np.uint64)
    # Smallest of every run of ``width``: from the running minima of blocks, forwards and backwards.
    width = length - piece + 1
    blocks = np.full(-(-len(ranked) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(ranked)] = ranked
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(data) - length + 1
    return (np.minimum(back[:n], ahead[width - 1 : width - 1 + n]) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def _stretches(docs: DataFrame, kind: str, length: int) -> DataFrame:
    """``start, size`` of each stretch, its mark and a hash of its content."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = utf8(part.column("text"))
                if len(data) < length:
                    continue
                mark = _marks(data, length)
                doc = np.searchsorted(offsets, np.arange(len(mark)), "right") - 1
                valid = np.arange(len(mark)) + length <= offsets[doc + 1]
                new = np.append(True, (mark[1:] != mark[:-1]) | (doc[1:] != doc[:-1]))
                start = np.flatnonzero(new & valid)
                if not len(start):
                    continue
                last = np.append(np.flatnonzero(new)[1:], len(mark))[np.searchsorted(np.flatnonzero(new), start)] - 1
                end = np.minimum(last + length, offsets[doc[start] + 1])
                hashes = range_hashes(data, np.concatenate([mark[start], start]), np.concatenate([mark[start] + int(length * PIECE), end]))
                n, owner = len(start), pa.array(doc[start])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("key").take(owner), part.column("copy").take(owner),
                        pa.array((start - offsets[doc[start]]).astype(np.int32)), pa.array((end - start).astype(np.int32)),
                        pa.array(hashes[:n].view(np.int64)), pa.array(hashes[n:].view(np.int64)),
                    ],
                    [*ROW, "start", "size", "mark", "content"],
                )

    return docs.mapInArrow(run, f"key {kind}, copy long, start int, size int, mark long, content long")


def _repeats(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Repeated ranges in the stretches of a partition, which come with equal marks together.

    Stretches with a frequent mark are passed on as they are, in ``passage``.
    """
    held, size = [], 0

    def settle() -> pa.RecordBatch:
        texts = [h[2] for h in held]
        begin = np.cumsum([0, *[len(t) + 1 for t in texts]])
        # Letters are bytes plus 2; 1 ends each stretch and 0 the shard.
        data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        text = np.append(data.astype(np.int16) + 2, 0)
        text[begin[1:] - 1] = 1
        order = suffix_array(text)
        whole = np.searchsorted(begin, order, "right")
        order = order[order + length < begin[np.minimum(whole, len(begin) - 1)]]
        equal = common_prefixes(data, order, length) >= length
        starts = np.sort(order[equal | np.append(equal[1:], False)]) if len(order) else order
        cut = np.flatnonzero(np.append(True, np.diff(starts) > length))[: len(starts)]
        first, last = starts[cut], starts[np.append(cut[1:], len(starts)) - 1] if len(starts) else starts
        owner = np.searchsorted(begin, first, "right") - 1
        rows = [(held[o][0], held[o][1], int(a - begin[o]), int(b - begin[o]) + length) for o, a, b in zip(owner, first, last)]
        return pa.RecordBatch.from_arrays(
            [
                *[pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, [pa.int64(), pa.int64(), pa.int32(), pa.int32()])],
                pa.nulls(len(rows), pa.binary()),
            ],
            ["mark", "content", "low", "high", "passage"],
        )

    for batch in batches:
        often = batch.filter(batch.column("frequent"))
        if len(often):
            none = pa.nulls(len(often), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [often.column("mark"), often.column("content"), none, none, often.column("passage").cast(pa.binary())],
                ["mark", "content", "low", "high", "passage"],
            )
        batch = batch.filter(pc.invert(batch.column("frequent")))
        for row in zip(*[batch.column(c).to_pylist() for c in ("mark", "content", "passage")]):
            if size > SHARD and row[0] != held[-1][0]:
                yield settle()
                held, size = [], 0
            held.append(row)
            size += len(row[2])
    if held:
        yield settle()


def _passages(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Each passage of each stretch: where it begins, how far on its mark is, and its hash."""

    def places(sizes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Stretch and place in it of each string of ``width`` bytes."""
        n = sizes - width + 1
        return np.repeat(np.arange(len(n)), n), np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)

    piece = int(length * PIECE)
    for whole in batches:
        for i in range(0, len(whole), 500):
            batch = whole.slice(i, 500)
            texts = batch.column("passage").to_pylist()
            data, sizes = np.frombuffer(b"".join(texts), np.uint8), np.array([len(t) for t in texts])
            begin = np.cumsum(sizes) - sizes
            owner, low = places(sizes, piece)
            at = begin[owner] + low
            is_mark = range_hashes(data, at, at + piece).view(np.int64) == batch.column("mark").to_numpy()[owner]
            mark = low[is_mark][np.unique(owner[is_mark], return_index=True)[1]]
            owner, low = places(sizes, length)
            at = begin[owner] + low
            of = pa.array(owner)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("mark").take(of), batch.column("content").take(of), pa.array(low.astype(np.int32)),
                    pa.array((mark[owner] - low).astype(np.int32)), pa.array(range_hashes(data, at, at + length).view(np.int64)),
                ],
                ["mark", "content", "low", "distance", "hash"],
            )


def _counted(stretches: DataFrame, length: int) -> DataFrame:
    """``mark, content, low, high``: the repeated range of each stretch that has one.

    Passages of one stretch all hold its mark, so they overlap and those that are repeated cover one range.
    """
    passages = stretches.mapInArrow(lambda b: _passages(b, length), "mark long, content long, low int, distance int, hash long")
    same = ["mark", "distance", "hash"]
    repeated = keep(passages.groupBy(*same).count().where("count > 1").select(*same), "repeats")
    return passages.join(repeated, same).groupBy("mark", "content").agg(F.min("low").alias("low"), (F.max("low") + length).alias("high"))


def remove_repeats(docs: DataFrame, length: int = 400, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_bytes, n_removed, n_spans, kept`` of each row.

    Goes: every byte covered by a string of ``length`` bytes that also starts
    anywhere else, judged on the input.  ``kept`` is the rest, as bytes.  A NULL
    text counts as empty; repeated rows are copies of each other.
    """
    kind = docs.schema[key].dataType.simpleString()
    texts = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.xxhash64(texts).alias("copy"), texts.alias("text"))
    same: list[Column] = [F.col("key").eqNullSafe(F.col("of_key")), F.col("copy") == F.col("of_copy")]

    found = keep(_stretches(rows, kind, length), "repeats")
    groups = keep(
        found.groupBy("mark", "content").agg(F.count("*").alias("n"), *[F.first(c).alias(c) for c in (*ROW, "start", "size")]), "repeats"
    )  # with any one of the places where the stretch is
    mixed = keep(
        groups.groupBy("mark").agg(F.count("*").alias("n"), (F.sum("size") > FREQUENT).alias("frequent")).where("n > 1").drop("n"), "repeats"
    )
    unclear = keep(
        groups.join(mixed, "mark").groupBy(F.col("key").alias("of_key"), F.col("copy").alias("of_copy"))
        .agg(F.collect_list(F.struct("mark", "content", "start", "size", "frequent")).alias("parts")), "repeats"
    )
    part = F.col("part")
    passages = (
        rows.dropDuplicates(["key", "copy"]).join(unclear, same).select(F.encode("text", "UTF-8").alias("data"), F.explode("parts").alias("part"))
        .select("part.mark", "part.content", "part.frequent", F.substring(F.col("data"), part["start"] + 1, part["size"]).alias("passage"))
    )
    sorted_passages = passages.repartition("mark", F.when(F.col("frequent"), F.col("content"))).sortWithinPartitions("mark", "content")
    settled = keep(
        sorted_passages.mapInArrow(lambda b: _repeats(b, length), "mark long, content long, low int, high int, passage binary"), "repeats"
    )
    partly = settled.where("passage is null").drop("passage")
    if not mixed.where("frequent").isEmpty():
        partly = partly.union(_counted(settled.where("passage is not null"), length))
    wholly = groups.where("n > 1").select("mark", "content", F.lit(0).alias("low"), F.col("size").alias("high"))
    ranges = keep(partly.union(wholly), "repeats")
    gone = keep(
        found.join(ranges, ["mark", "content"])
        .groupBy(F.col("key").alias("of_key"), F.col("copy").alias("of_copy"), (F.col("start") + F.col("low")).alias("low"))
        .agg(F.max(F.col("start") + F.col("high")).alias("high"))
        .groupBy("of_key", "of_copy").agg(F.collect_list(F.struct("low", "high")).alias("gone")), "repeats"
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for source, ranges in zip(batch.column("text").to_pylist(), batch.column("gone").to_pylist()):
                data, at, spans, kept = source.encode(), 0, 0, []
                for r in sorted(ranges or [], key=lambda r: r["low"]):
                    if r["low"] > at or not spans:
                        kept.append(data[at : r["low"]])
                        spans += 1
                    at = max(at, r["high"])
                kept = b"".join([*kept, data[at:]])
                out.append((len(data), len(data) - len(kept), spans, kept))
            columns = [pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 4, [pa.int64()] * 3 + [pa.binary()])]
            yield pa.RecordBatch.from_arrays([batch.column("key"), *columns], ["key", "n_bytes", "n_removed", "n_spans", "kept"])

    left = rows.join(gone, same, "left").select("key", "text", "gone")
    return left.mapInArrow(cut, f"key {kind}, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("key", key)
