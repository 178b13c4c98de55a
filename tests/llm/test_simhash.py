"""Fingerprints and close pairs against brute-force versions."""

from __future__ import annotations

import random
import re

import xxhash

from carelake.llm.simhash import close_pairs, fingerprints, near_duplicate_groups


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_of_odd_texts(spark):
    texts = ["", None, "One", "one TWO", " a  b\n\tc ", "É é\x85x y z", "\n", "x " * 3000, "a b c d e f g"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(3, "again three", "x")]
    got = fingerprints(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")).collect()
    assert sorted((r[0], r[1] & (1 << 64) - 1) for r in got) == sorted((i, plain_fingerprint(t)) for i, t, _ in rows)


def test_close_pairs_equal_all_pairs(spark):
    rng = random.Random(4)
    points = {rng.getrandbits(64) for _ in range(150)}
    for p in list(points):
        for _ in range(5):
            q = p
            for b in rng.sample(range(64), rng.randint(1, 5)):
                q ^= 1 << b
            points.add(q)
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in points)
    table = spark.createDataFrame([(p, i) for i, p in enumerate(signed)], "fingerprint long, first long")
    got = {frozenset(r) for r in close_pairs(table).collect()}
    mask = (1 << 64) - 1
    assert got == {
        frozenset((i, j)) for i in range(len(signed)) for j in range(i)
        if ((signed[i] ^ signed[j]) & mask).bit_count() <= 3
    }


def test_groups_reach_the_smallest_key(spark):
    rows = [(5, "same words here again"), (2, "Same  words here AGAIN"), (9, None), (7, ""), (None, "alone in this"), (5, "same words here again")]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (2, 2), (5, 2), (5, 2), (7, 7), (9, 7)]
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_anchors_are_not_broadcast(spark):
    """A point has dozens of anchors, which Spark's estimate of the table's size leaves out."""
    points = spark.createDataFrame([(1, 1), (3, 2)], "fingerprint long, first long")
    assert "Broadcast" not in close_pairs(points)._jdf.queryExecution().executedPlan().toString()
