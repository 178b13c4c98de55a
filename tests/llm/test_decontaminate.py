"""Benchmark items found in documents; all texts are made up of invented words."""

from __future__ import annotations

import random

import numpy as np

from carelake.llm.decontaminate import BINS, _at_most_shared, _in_order, _masks, benchmark_matches


def prose(rng: random.Random, n: int) -> str:
    common = ["the", "of", "and", "to", "in"]
    return " ".join(rng.choice(common) if rng.random() < 0.4 else "".join(rng.choices(["ka", "lo", "mi", "ter", "un", "so"], k=4)) for _ in range(n))


def test_verbatim_and_reworded_items_are_found_and_others_left(spark):
    rng = random.Random(2)
    items = [(i, f"{prose(rng, rng.randint(15, 60))}. {prose(rng, 8)}.") for i in range(20)] + [(50, None), (51, ""), (52, "...")]
    docs = [(i, prose(rng, rng.randint(0, 400))) for i in range(300)] + [(900, None), (901, ""), (902, prose(rng, 30_000))]
    want = set()
    for i in range(0, 40):
        item = i % 20
        words = items[item][1].split()
        if i >= 20:  # every eighth word of the question replaced
            words = [prose(rng, 1) if k % 8 == 3 and k < len(words) - 8 else w for k, w in enumerate(words)]
        docs.append((1000 + i, f"{prose(rng, i * 9)} {' '.join(words).upper()}\n{prose(rng, 50)}"))
        want.add((1000 + i, item))
    table = spark.createDataFrame([(*d, 7) for d in docs], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(items + items[:2], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_matches(table, benchmark).collect()} == want
    assert benchmark_matches(table.where("false"), benchmark).count() == 0
    assert benchmark_matches(table, benchmark.where("false")).count() == 0


def test_reworded_items_of_a_large_benchmark_are_found(spark):
    rng = random.Random(4)
    items = [(i, f"{prose(rng, 40)}. {prose(rng, 8)}.") for i in range(2000)]
    docs = []
    for i, text in items:  # three in ten words of the question replaced
        words = text.split()
        for k in rng.sample(range(40), 12):
            words[k] = prose(rng, 1)
        docs.append((i, f"{prose(rng, 60)} {' '.join(words)} {prose(rng, 60)}"))
    found = benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    share = found.where("doc_id = item_id").count() / len(items)
    assert share >= 0.99


def test_short_items_must_stand_together(spark):
    rng = random.Random(6)
    common = "what is the time who was it and of to in a".split()
    docs = [(i, " ".join(rng.choice(common) if rng.random() < 0.5 else prose(rng, 1) for _ in range(200))) for i in range(400)]
    items = [(1, "What is the time?"), (2, "Who was it?"), (3, f"{prose(rng, 40)}.")]
    docs += [(900, f"{prose(rng, 50)} What is the time? {prose(rng, 50)}"), (901, f"{prose(rng, 9)} {items[2][1]}")]
    found = benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    plain = {(d, i) for d, t in docs for i, x in items if f" {x.lower().strip('?.')} " in f" {t.lower().replace('?', '').replace('.', '')} "}
    assert {(r.doc_id, r.item_id) for r in found.collect()} == plain and {(900, 1), (901, 3)} <= plain


def test_common_subsequence():
    rng = random.Random(0)
    for _ in range(200):
        a, b = ([rng.randint(0, 5) for _ in range(rng.randint(1, 30))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert _in_order(_masks(a), len(a), b) == table[-1][-1]


def test_places_with_too_few_shared_words_are_told_without_comparing_order():
    rng = np.random.default_rng(4)
    items = rng.integers(0, 3 * BINS, (20, 30))
    found = np.concatenate([rng.integers(0, 3 * BINS, 2000), items[7]])
    holds = np.zeros((20, BINS), bool)
    for i, item in enumerate(items):
        holds[i, item % BINS] = True
    which, a = rng.integers(0, 20, 500), rng.integers(0, 1900, 500)
    which[0], a[0] = 7, 2000
    b = np.minimum(a + rng.integers(0, 60, 500), len(found))
    b[0] = len(found)
    most = _at_most_shared(holds, which, found, a, b)
    ordered = [_in_order(_masks(items[i].tolist()), 30, found[x:y].tolist()) for i, x, y in zip(which, a, b)]
    assert (most >= ordered).all() and most[0] == 30 and (most[1:] < 18).all()
    assert not len(_at_most_shared(holds, which[:0], found, a[:0], b[:0]))
