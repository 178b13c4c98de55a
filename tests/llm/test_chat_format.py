"""Formatted conversations are read back exactly; the turns are made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

from pyspark.sql import functions as F

from carelake.llm.chat_format import Template, format_turns, read_turns
from carelake.llm.ordered_rows import digests

SCHEMA = "conv_id long, turn long, role string, text string, state string"


def test_odd_texts_come_back(spark):
    rng = random.Random(4)
    pieces = ["<|", "|", "<", "\\", "<\\|", "<|end|>\n", "<|text|>", "</s>[INST]", "\n", "é", "$1", "\0", "word "]
    turns = [(i % 9, i, rng.choice(["user", "assistant", "<|x", "a\nb"]), "".join(rng.choices(pieces, k=rng.randint(0, 9))), "x") for i in range(900)]
    found = read_turns(format_turns(spark.createDataFrame(turns, SCHEMA))).collect()
    assert sorted((r.conv_id, r.role, r.text) for r in found) == sorted((t[0], *t[2:4]) for t in turns)
    for r in found:
        assert r.learned == (r.text if r.role == "assistant" else "")
        assert r.formatted.count("<|") == 3


def test_turn_order_and_digests(spark):
    turns = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (2, 0, "assistant", "c"), (2, 1, "assistant", "d"), (2, None, "system", None), (3, 0, None, "e")]
    table = spark.createDataFrame([(*t, "") for t in turns], SCHEMA)
    found = format_turns(table)
    assert sorted((r.conv_id, r.state, r.allowed) for r in found.collect()) == [
        (1, "answered", True), (1, "asked", True), (2, "answered", False), (2, "answered", False), (2, "briefed", True), (3, "start", False),
    ]
    got = {r.conv_id: r for r in digests(read_turns(found), "text", "learned").collect()}
    assert (got[2].rows, got[2].text_chars, got[2].text_sha256) == (3, 2, sha256(b"cd").hexdigest())
    assert got[1].learned_sha256 == sha256(b"b").hexdigest() and got[3].learned_sha256 == sha256(b"").hexdigest()
    assert digests(read_turns(format_turns(table.where("false"))), "text").count() == 0


def test_another_template(spark):
    template = Template(machine={"start": {"coach": "start"}}, complete=frozenset({"start"}), learned=frozenset({"coach"}), turn="<|t|>", text="<|x|>", end="<|e|>")
    table = spark.createDataFrame([(1, 0, "coach", "<|e|>"), (1, 1, "user", "no")], "conv_id long, turn long, role string, text string")
    got = read_turns(format_turns(table, template), template).orderBy(F.desc("allowed")).collect()
    assert [(r.text, r.learned, r.allowed) for r in got] == [("<|e|>", "<|e|>", True), ("no", "", False)]
