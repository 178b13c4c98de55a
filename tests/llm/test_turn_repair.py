"""Repairs against a plain search for the cheapest edits; the turns are made up for the tests."""

from __future__ import annotations

import random
from functools import cache

from carelake.llm.turn_repair import audit_turns, cheapest_edits, repaired_turns


def plain(symbols: str) -> tuple[int, str]:
    """The least (cost, edits) over all ways to read the turns into ``s?(ua)+`` or nothing."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    @cache
    def best(i: int, last: str, inserts: int) -> tuple[float, str]:
        found = [(0, "")] if i == len(symbols) and last in ("", "a") else [(float("inf"), "")]
        moves = []
        if i < len(symbols):
            kind, extra = symbols[i].lower(), 5 * symbols[i].isupper()
            moves.append((2, "D", i + 1, last, 0))
            if kind != "x":
                moves += [(extra, "K", i + 1, kind, 0)] * (kind in follows[last])
                moves += [(1 + extra, "R", i + 1, r, 0) for r in follows[last] if r != "s"]
        if inserts < 4:
            moves += [(5, "I", i, r, inserts + 1) for r in follows[last] if r != "s"]
        for cost, letter, j, role, n in moves:
            rest = best(j, role, n)
            found.append((cost + rest[0], letter + rest[1]))
        return min(found)

    return best(0, "", 0)


def test_edits_are_the_cheapest_and_first_by_alphabet():
    rng = random.Random(3)
    cases = ["", "s", "x", "ua", "sua", "a", "S", "UA", "u" * 40, "ua" * 30, "a" * 33 + "u" * 7]
    cases += ["".join(rng.choices("suaoxSUAO", k=rng.randint(1, 9))) for _ in range(3000)]
    cases += ["".join(rng.choice("uaxU") * rng.randint(1, 6) for _ in range(5)) for _ in range(300)]
    for symbols in cases:
        assert cheapest_edits(symbols) == plain(symbols), symbols


def test_faults_and_repaired_turns(spark):
    turns = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes?\n"), (1, 1, "assistant", "Yes?\n"), (1, 4, "user", "cut off"), (1, 5, "assistant", " \t"),
        (2, None, "assistant", "Good day!"), (2, None, None, None), (3, 3, "robot", "Hm."), (3, 4, "assistant", "So it is."), (4, 7, "user", ""),
    ]
    table = spark.createDataFrame([(*t, "extra") for t in turns], "conv_id long, turn long, role string, text string, audit string")
    audit = audit_turns(table)
    assert {tuple(r) for r in audit.collect()} == {
        (1, 2, 1, 1, 1, 1, 6, "KKDDD"), (2, 0, 1, 0, 0, 1, 4, "DD"), (3, 0, 0, 0, 0, 1, 1, "RK"), (4, 0, 1, 0, 0, 0, 2, "D"),
    }
    assert sorted(tuple(r) for r in repaired_turns(table, audit).collect()) == [
        (1, 0, "user", "Hi.", "K"), (1, 1, "assistant", "Yes?\n", "K"), (3, 0, "user", "Hm.", "R"), (3, 1, "assistant", "So it is.", "K"),
    ]
    assert repaired_turns(table.where("false"), audit_turns(table.where("false"))).count() == 0
