"""Repairing the turn order of damaged conversations with the cheapest edits.

A repaired conversation is an optional system turn and then pairs of a user
and an assistant turn.  Blank and repeated turns must go; others may be kept,
given another role or deleted, and empty turns may be inserted.

The costs come from dynamic programming over runs of equal turns.  What a turn
may do to the four states of the order is a matrix of costs; a run of n equal
turns is its n-th power in the (min, +) sense, put together from stored powers
of two.  From the costs at the run ends the edits are then chosen turn by turn.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.ordered_rows import batches_of, in_turn, rows_of
from carelake.store import keep

RETITLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: For each state (start, after system, after user, after assistant), the initial of the next role and the state it leads to.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
COMPLETE = (0, 3)
STATES = range(len(FOLLOWS))
ROLES = {"u": "user", "a": "assistant"}
#: A turn that must go.  Others are the initial of their role, a capital if truncated.
GONE = "x"
NEVER = float("inf")
SPACE = " \t\n\v\f\r"

Costs = tuple[float, ...]
Matrix = tuple[Costs, ...]


def _times(a: Matrix, b: Matrix) -> Matrix:
    return tuple(tuple(min(x + y for x, y in zip(row, column)) for column in zip(*b)) for row in a)


def _apply(a: Matrix, costs: Costs) -> Costs:
    return tuple(min(x + y for x, y in zip(row, costs)) for row in a)


def _added(state: int) -> tuple[str, int] | None:
    """The initial of the user or assistant turn that may come next, and the state after it."""
    return next(((r, to) for r, to in FOLLOWS[state].items() if r in ROLES), None)


def _edits(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Each edit of one turn with its cost and the state it leads to, in alphabetical order."""
    yield "D", DELETE, state
    if symbol != GONE:
        extra = TRUNCATED if symbol.isupper() else 0
        if symbol.lower() in FOLLOWS[state]:
            yield "K", extra, FOLLOWS[state][symbol.lower()]
        yield "R", RETITLE + extra, _added(state)[1]


def _inserts() -> Matrix:
    """The cost of getting from state to state by inserted turns alone."""
    one = tuple(tuple(0 if s == t else INSERT if _added(s)[1] == t else NEVER for t in STATES) for s in STATES)
    return _times(one, _times(one, one))


INSERTS = _inserts()
AT_END = _apply(INSERTS, tuple(0 if s in COMPLETE else NEVER for s in STATES))


@cache
def _power(symbol: str, k: int) -> Matrix:
    """The costs of ``2**k`` turns of this kind, inserted turns before each included."""
    if k:
        return _times(_power(symbol, k - 1), _power(symbol, k - 1))
    turn = [[NEVER] * len(STATES) for _ in STATES]
    for state in STATES:
        for _, cost, to in _edits(symbol, state):
            turn[state][to] = min(turn[state][to], cost)
    return _times(INSERTS, tuple(map(tuple, turn)))


@lru_cache(1 << 16)
def _before(symbol: str, n: int, costs: Costs) -> Costs:
    """The cost from each state ahead of ``n`` turns of this kind, given the costs behind them."""
    for k in range(n.bit_length()):
        if n >> k & 1:
            costs = _apply(_power(symbol, k), costs)
    return costs


@lru_cache(1 << 16)
def _choice(symbol: str, state: int, behind: Costs) -> tuple[str, int]:
    """The edits of one turn, inserted ones before it included, and the state after it."""
    ahead, letters = _before(symbol, 1, behind), ""
    while True:
        options = [(letter, to) for letter, cost, to in _edits(symbol, state) if cost + behind[to] == ahead[state]]
        to = _added(state)[1]
        if INSERT + ahead[to] == ahead[state]:
            options.append(("I", to))
        letter, state = min(options)
        letters += letter
        if letter != "I":
            return letters, state


def cheapest_edits(symbols: str) -> tuple[int, str]:
    """The cost of the repair and its edits: Delete, Insert, Keep or Rerole; of equally cheap ones the first by alphabet."""
    runs = [(symbol, sum(1 for _ in run)) for symbol, run in groupby(symbols)]
    behind, total = [AT_END], 0
    for symbol, n in reversed(runs):
        costs = _before(symbol, n, behind[-1])
        least = min(costs)
        total += least
        behind.append(tuple(c - least for c in costs))  # small numbers, so that equal ends are met again
    total += behind.pop()[0]
    state, out = 0, []
    for (symbol, n), costs in zip(runs, reversed(behind)):
        for left in range(n - 1, -1, -1):
            letters, state = _choice(symbol, state, _before(symbol, left, costs))
            out.append(letters)
    while state not in COMPLETE:
        state = _added(state)[1]
        out.append("I")
    return int(total), "".join(out)


AUDIT = pa.schema([
    ("conv_id", pa.int64()), *[(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string())
])


def _turns(conversations: DataFrame) -> DataFrame:
    whole = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    return conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *whole)


def audit_turns(conversations: DataFrame) -> DataFrame:
    """The faults of each conversation, and the edits that repair it.

    ``gaps`` counts turn numbers missing between the first and the last.  A
    turn is ``blank``, else a ``duplicate`` of an earlier one's role and text,
    else ``truncated`` if it doesn't end in ``.``, ``!`` or ``?``.  ``illegal``
    counts neighbours out of order.  ``audit`` has one letter per edit.  A NULL
    role or text counts as empty, a NULL turn number comes first.  Memory: two
    bytes for each turn of the longest conversation, and what its runs take.
    """
    last = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    turns = _turns(conversations).select("conv_id", "turn", "role", F.md5("text").alias("digest"), last.alias("last"))
    same = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    fault = F.when(F.col("last") == "", "blank").when(F.row_number().over(same) > 1, "duplicate").when(~F.col("last").isin(*".!?"), "truncated")
    judged = turns.select("conv_id", "turn", "role", "digest", fault.alias("fault"))
    ordered = judged.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest", F.col("fault") == "duplicate")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, found in groupby(rows_of(batches), itemgetter(0)):
            counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
            first = turn = None
            numbers, illegal, before, symbols = 0, 0, None, bytearray()
            for _, number, initial, fault in found:
                if number is not None:
                    first = number if first is None else first
                    numbers += number != turn
                    turn = number
                illegal += before is not None and before + initial not in ("su", "ua", "au")
                before = initial
                if fault:
                    counts[fault] += 1
                kind = initial if initial in ("s", "u", "a") else "o"
                symbols += (GONE if fault in ("blank", "duplicate") else kind.upper() if fault else kind).encode()
            gaps = turn - first + 1 - numbers if numbers else 0
            yield conv_id, gaps, *counts.values(), illegal, *cheapest_edits(symbols.decode())

    result = ", ".join(f"{c} {'string' if c == 'audit' else 'long'}" for c in AUDIT.names)
    narrow = ordered.select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), "fault")
    return keep(narrow.mapInArrow(lambda batches: batches_of(rows(batches), AUDIT), result), "turn-audit")


def repaired_turns(conversations: DataFrame, audit: DataFrame) -> DataFrame:
    """The turns that ``audit_turns`` leaves, numbered from 0 and in order, with the ``edit`` behind each.

    Each conversation's edits are sorted ahead of its turns, so that one pass
    applies them and holds no texts.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])

    def repaired(rows: Iterator[tuple]) -> Iterator[tuple[str, str, str]]:
        state = 0
        for letter in next(rows)[3]:
            role, text = next(rows)[1:3] if letter != "I" else ("", "")
            if letter == "D":
                continue
            if letter == "K":
                state = FOLLOWS[state][role[0]]
            else:
                initial, state = _added(state)
                role = ROLES[initial]
            yield role, text, letter

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, found in groupby(rows_of(batches), itemgetter(0)):
            for turn, row in enumerate(repaired(found)):
                yield conv_id, turn, *row

    turns = _turns(conversations).withColumn("audit", F.lit(None).cast("string"))
    plans = audit.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"), "audit")
    both = turns.unionByName(plans).withColumn("digest", F.md5("text")).repartition("conv_id")
    ordered = both.sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "digest")
    result = "conv_id long, turn long, role string, text string, edit string"
    return ordered.select("conv_id", "role", "text", "audit").mapInArrow(lambda batches: batches_of(rows(batches), schema), result)
