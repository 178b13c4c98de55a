"""Suffix order and repeated passages against brute-force versions."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

import pytest

from carelake.llm import suffix_dedup
from carelake.llm.induced_sort import common_prefixes, suffix_array
from carelake.llm.suffix_dedup import remove_repeats


def test_suffix_order_with_queues_in_memory_and_on_disk():
    rng = random.Random(1)
    for _ in range(400):
        letters = rng.choice([1, 2, 3, 10])
        text = np.array([rng.randint(1, letters) for _ in range(rng.randint(0, 60))] + [0])
        order = suffix_array(text, limit=rng.choice([0, 5, 1 << 20]))
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())
        shared = common_prefixes(text, order, 7)
        for k in range(1, len(order)):
            a, b = text[order[k - 1] :], text[order[k] :]
            n = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
            assert shared[k] == min(n, 7)


def plain(texts: list[str | None], length: int) -> list[tuple]:
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if count[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        out.append((len(d), sum(gone), len(bytes(gone).replace(b"\0", b" ").split()), bytes(c for c, g in zip(d, gone) if not g)))
    return out


@pytest.mark.parametrize("frequent", [suffix_dedup.FREQUENT, 1000, 0])
def test_repeats_equal_a_plain_search(spark, monkeypatch, frequent):
    monkeypatch.setattr(suffix_dedup, "FREQUENT", frequent)
    rng = random.Random(3)
    make = lambda n: "".join(rng.choices(["a", "b ", "é", "\n", "the ", "x"], k=n))
    shared = [make(rng.randint(20, 120)) for _ in range(12)]
    texts = [None, "", "short", "a" * 500, "z" * 63, "z" * 64 + "q", "z" * 64, shared[0], shared[0]]
    for _ in range(120):
        texts.append("".join(rng.choice([make(rng.randint(0, 50)), rng.choice(shared), rng.choice(shared)[5:70]]) for _ in range(rng.randint(1, 8))))
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, copy string").repartition(5), length=64).collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in sorted(got)] == plain(texts, 64)
    twice = remove_repeats(spark.createDataFrame([(1, "w" + make(90)[:80])] * 2 + [(None, "é" * 40)], "doc_id long, text string"), length=64)
    assert sorted((r.doc_id or 0, r.n_spans) for r in twice.collect()) == [(0, 1), (1, 1), (1, 1)]
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_passage_in_very_many_texts_is_not_sorted_in_one_task(spark, monkeypatch):
    rng = random.Random(5)
    make = lambda n: "".join(rng.choices("abcdefgh", k=n))
    shared = make(420)
    # Each text has its own sign beside the passage; some begin with the same two bytes, and some end with the same one.
    texts = [f"{make(400)}{chr(0x4E00 + i)}{shared}{chr(0x4E00 + i)}{make(400)}" for i in range(2400)]
    stored = []
    monkeypatch.setattr(suffix_dedup, "keep", lambda df, purpose, keep=suffix_dedup.keep: stored.append(keep(df, purpose)) or stored[-1])
    got = remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [(r.n_removed, r.n_spans) for r in got] == [(423, 1)] * 2400
    assert any("passage" in s.columns and s.where("passage is not null").count() >= 2000 for s in stored)
