"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

A text's fingerprint takes the majority bit over the hashes of its word
shingles.  To find close fingerprints without comparing all of them, the
codewords of a Hamming code serve as anchors: of two fingerprints that differ
in at most ``distance`` bits, one 32-bit half differs in at most half as many.
Each half has 31 bits in a code whose every word lies within one bit of exactly
one anchor.  A fingerprint is at home at that anchor and visits all anchors
within the covering radius plus the half's threshold, so that a close pair
surely meets at the home of either; there, all 64 bits are compared.

Equal fingerprints are one row before any of that, so copies cost nothing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.text_arrays import IS_SPACE, slices, utf8, words
from carelake.operators.components import connected_components
from carelake.store import keep

CODE_BITS = 31
COVERING_RADIUS = 1
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
LOWER[IS_SPACE] = ord(" ")


def _fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    data, offsets = utf8(texts)
    w = words(data, offsets)
    # One space between words: then the bytes of a shingle lie side by side.
    width = w.end - w.start
    shift = np.cumsum(width + 1) - width - 1
    joined = np.full(int((width + 1).sum()), ord(" "), np.uint8)
    inside = ~IS_SPACE[data]
    place = np.ones(len(joined), bool)
    place[shift + width] = False
    joined[place] = LOWER[data[inside]]
    text = memoryview(joined.tobytes())
    counts = np.diff(w.first)
    shingles = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    first = np.concatenate([[0], np.cumsum(shingles)])
    at = np.repeat(w.first[:-1] - first[:-1], shingles) + np.arange(first[-1])
    last = np.minimum(at + shingle, np.repeat(w.first[1:], shingles)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(text[a:b], 42) for a, b in zip(shift[at].tolist(), (shift + width)[last].tolist())), np.uint64, first[-1]
    )
    out = np.zeros(len(texts), np.uint64)
    some = np.flatnonzero(shingles)
    if len(some):
        for bit in range(8):  # every eighth bit of all hashes at once, one in each byte
            ones = ((hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101)).view(np.uint8).reshape(-1, 8)
            total = np.add.reduceat(ones, first[some], axis=0, dtype=np.int64)
            major = (2 * total > shingles[some, None]).astype(np.uint8)
            out[some] |= np.ascontiguousarray(major).view(np.uint64).ravel() << np.uint64(bit)
    return out.view(np.int64)


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``key, fingerprint`` (the 64 bits as a long) of each row.

    Letters A-Z count as lower case.  A text of fewer words than a shingle is
    one shingle; one without words, or NULL, has the fingerprint zero.
    """
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array(_fingerprints(part.column("text"), shingle))], ["key", "fingerprint"]
                )

    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
    return rows.mapInArrow(run, f"key {kind}, fingerprint long").withColumnRenamed("key", key)


def _flips(reach: int) -> list[list[int]]:
    """For each syndrome of the code, the bit flips of up to ``reach`` bits that lead to an anchor."""
    found = defaultdict(list)
    for n in range(reach + 1):
        for places in combinations(range(1, CODE_BITS + 1), n):
            syndrome = 0
            for p in places:
                syndrome ^= p
            found[syndrome].append(sum(1 << (p - 1) for p in places))
    return [found[s] for s in range(CODE_BITS + 1)]


def _syndrome(half: Column) -> Column:
    """XOR of the places (1 to 31) of a half's set bits, one parity check for each of its five bits."""
    checks = [sum(1 << (p - 1) for p in range(1, CODE_BITS + 1) if p >> j & 1) for j in range(5)]
    total = F.lit(0)
    for j, mask in enumerate(checks):
        total = total + (F.bit_count(half.bitwiseAND(F.lit(mask))) % 2) * (1 << j)
    return total.cast("int")


def _anchors(points: DataFrame, reach: int) -> DataFrame:
    """A row for each half of a fingerprint and each anchor within ``reach`` bits of it."""
    table = F.array(*[F.array(*[F.lit(m).cast("long") for m in masks]) for masks in _flips(reach)])
    mask = F.lit((1 << CODE_BITS) - 1)
    halves = F.array(F.col("fingerprint").bitwiseAND(mask), F.shiftright("fingerprint", 32).bitwiseAND(mask))
    split = points.select("fingerprint", "first", F.posexplode(halves).alias("half", "bits"))
    flips = F.explode(F.element_at(table, _syndrome(F.col("bits")) + 1)).alias("flip")
    return split.select("fingerprint", "first", "half", "bits", flips).select(
        "fingerprint", "first", (F.col("bits").bitwiseXOR(F.col("flip")) * 2 + F.col("half")).alias("anchor")
    )


def close_pairs(points: DataFrame, distance: int = 3) -> DataFrame:
    """``first, other_first`` of each pair of rows whose fingerprints differ in 1 to ``distance`` bits.

    ``points`` has one row for each ``fingerprint``, with the key ``first`` that names it.
    """
    home = _anchors(points, COVERING_RADIUS)
    visits = _anchors(points, COVERING_RADIUS + distance // 2).toDF("other", "other_first", "anchor")
    apart = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other")))
    # Spark takes either side for as small as the points; merged, none is collected to be broadcast.
    return (
        home.join(visits.hint("merge"), "anchor").where((F.col("fingerprint") < F.col("other")) & (apart <= distance))
        .select("first", "other_first")
    )


def near_duplicate_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3
) -> DataFrame:
    """``key, fingerprint, component_id`` of each row: the smallest key reachable over close fingerprints.

    Repeated rows and rows with a NULL key are kept; a group that has only
    NULL keys has a NULL component.  An empty table gives an empty result.
    """
    found = keep(fingerprints(docs, key, text, shingle), "simhash")
    points = keep(found.groupBy("fingerprint").agg(F.min(key).alias("first")), "simhash")
    named = points.where(F.col("first").isNotNull())
    groups = connected_components(close_pairs(named, distance)).toDF("first", "label")
    labels = keep(
        points.join(groups, "first", "left").select("fingerprint", F.coalesce("label", "first").alias("component_id")),
        "simhash",
    )
    return found.join(labels, "fingerprint").select(key, "fingerprint", "component_id")
