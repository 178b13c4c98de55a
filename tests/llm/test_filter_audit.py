"""The filter audit against applying the filters one by one; all texts are made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import permutations

from pyspark.sql import functions as F

from carelake.llm import filter_audit
from carelake.llm.text_trie import TextTrie


def plain(docs: list[tuple], labels: dict) -> dict:
    split = re.compile(r"[^\x20\x09-\x0D]+").findall
    least, failing = {}, []
    for number, text, _ in docs:
        least[text or ""] = min(least.get(text or "", number), number)
    for number, text, part in docs:
        text = text or ""
        words = split(text)
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": number > least[text],
        }
        failing.append((part or "", {f for f, bad in fails.items() if bad}, *labels.get(number, (0, 0))))
    out = {}
    for part in {p for p, *_ in failing}:
        rows = [r[1:] for r in failing if r[0] == part]
        removed = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left, gone = rows, []
            for step, f in enumerate(order, 1):
                now = [r for r in left if f in r[0]]
                left = [r for r in left if f not in r[0]]
                removed[f] += len(now)
                out[part, order, step] = [
                    len(left), len(now), sum(f in r[0] for r in gone), sum(r[0] == {f} for r in rows), sum(r[1] == 1 for r in now), sum(r[2] == 1 for r in now),
                ]
                gone = gone + now
        for (p, order, step), row in out.items():
            if p == part:
                row.append(removed[order[step - 1]])
    return out


def made_up_docs(rng: random.Random) -> list[tuple]:
    opening = "All of these texts begin with the same long line. " * 3
    texts = [None, "", " ", "#", "a", "ab", "abc", "é" * 30, "\x85 \x1f", opening]
    for i in range(120):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice([5, 199, 200, 260]))]
        texts.append(rng.choice(["", opening]) + " ".join(words) + rng.choice(["", "", "#", " SHOUTED" * 9]))
    picked = [rng.choice(texts) for _ in range(300)] + texts + [opening + "copied"] * 200
    return [(i, t, rng.choice(["en", "de", "", None])) for i, t in enumerate(picked)]


def test_audit_equals_filters_applied_one_by_one(spark):
    rng = random.Random(2)
    docs = made_up_docs(rng)
    labels = {i: (rng.randrange(2), rng.randrange(2)) for i in range(0, 400, 2)}
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, lang string, failed string").repartition(7)
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(None, 1, 1), (9999, None, 1)], "doc_id long, quality int, toxic int")
    want = plain(docs, labels)
    for limit in (filter_audit.TRIE_CHARS, 2000):  # the latter empties tries and lengthens prefixes
        got = filter_audit.audit(table, marks, limit=limit).collect()
        assert {tuple(r)[:3]: list(r)[3:] for r in got} == want and len(got) == len(want)
    assert filter_audit.audit(table.where("false"), marks).count() == 0


def test_prefixes_grow_until_little_text_shares_one(spark):
    texts = [f"{'same start ' * 20}{i} {'x' * 50}" for i in range(200)] + [f"{i} other" for i in range(50)] + ["short"] * 9
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    found = filter_audit.with_prefix(table, limit=5000)
    assert found.where(~F.startswith("text", "prefix")).isEmpty() and found.count() == len(texts)
    assert found.groupBy("prefix").agg(F.sum(F.length("text")).alias("n")).agg(F.max("n")).first()[0] <= 5000


def test_trie_keeps_the_smallest_id_of_each_text():
    rng = random.Random(1)
    rows = [(rng.randrange(90), "".join(rng.choices("ab", k=rng.randrange(7)))) for _ in range(2000)]
    trie = TextTrie()
    larger = [row for number, text in rows for row in trie.insert(text, number, (number, text))]
    kept = [row for text, node in trie.texts() for row in node.rows]
    least = {t: min(n for n, u in rows if u == t) for _, t in rows}
    assert sorted(larger + kept) == sorted(rows)
    assert sorted(kept) == sorted(r for r in rows if r[0] == least[r[1]])
