"""Repetition figures against a plain count, and the verdict on clear cases."""

from __future__ import annotations

import random
import re
from collections import Counter

from carelake.llm.quality import repetition


def plain(text: str | None) -> tuple:
    text = text or ""
    split = re.compile(r"[^\x20\x09-\x0D]+").findall
    words = split(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    twice = {w for w, n in Counter(windows).items() if n > 1}
    lines = [x for x in text.split("\n") if split(x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
        len({i + j for i, w in enumerate(windows) if w in twice for j in range(5)}),
    )


def test_figures_equal_a_plain_count(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\n", "a", "a\na\n a\na\r\n", "é\x85 è # *", "x y z u v " * 400, " a b"]
    for _ in range(200):
        texts.append("".join(rng.choice(["a ", "b ", "ç ", "d\n", "e#", "\t", "f "]) for _ in range(rng.randint(1, 120))))
    rows = [(i, t, True) for i, t in enumerate(texts)]
    got = repetition(spark.createDataFrame(rows, "doc_id long, text string, kept boolean")).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in got} == {i: plain(t) for i, t, _ in rows}
    for r in got:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_repetitive_texts_go_and_clean_ones_stay(spark):
    fresh = " ".join(f"w{i}" for i in range(200))
    line = "one line of several quite different words"
    texts = [fresh, f"{fresh} {fresh}", fresh + f"\n{line}" * 2, "\n".join([fresh[:100], *["short line here"] * 12])]
    got = repetition(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.kept for r in sorted(got)] == [True, False, True, False]
    assert repetition(spark.createDataFrame([], "doc_id long, text string")).count() == 0
