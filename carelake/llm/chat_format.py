"""Conversations as training text: marked turns, of which only some are learned.

A template says which role may follow which, how turns are marked and whose
texts are learned.  A finite-state machine reads each conversation's roles in
order and tells the turns that the template doesn't allow; they are formatted
all the same.  Marks inside a text are escaped, so the formatted text can be
read back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.ordered_rows import batches_of, in_turn, rows_of


@dataclass(frozen=True)
class Template:
    """``machine`` gives the next state for each state and role; a conversation starts in ``start``.

    A turn is ``turn``, its role, ``text``, its text and ``end``.  Each of the
    three marks begins with ``<|``, which occurs nowhere else in the output.
    """

    machine: Mapping[str, Mapping[str, str]] = field(default_factory=lambda: {
        "start": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    })
    start: str = "start"
    complete: frozenset[str] = frozenset({"answered"})
    learned: frozenset[str] = frozenset({"assistant"})
    turn: str = "<|turn|>"
    text: str = "<|text|>"
    end: str = "<|end|>\n"

    def after(self, state: str, role: str) -> tuple[str, bool]:
        """The state after a turn, and whether the turn was allowed; if not, it counts as the first such turn that is."""
        if role in self.machine[state]:
            return self.machine[state][role], True
        return next((follows[role] for follows in self.machine.values() if role in follows), state), False


def escaped(text: str) -> str:
    r"""``<|`` becomes ``<\|``, and ``<\|`` gets one more backslash, and so on."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


SEGMENTS = pa.list_(pa.struct([("text", pa.string()), ("learned", pa.bool_())]))
FORMATTED = pa.schema([("conv_id", pa.int64()), ("state", pa.string()), ("allowed", pa.bool_()), ("segments", SEGMENTS)])


def format_turns(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per turn, in order and each conversation in one task: the machine's ``state``, whether it ``allowed`` the turn, and ``segments``.

    Each segment has its ``text`` and whether it is ``learned``.  A NULL role or
    text counts as empty.  Memory: one batch of turns, however long the
    conversation.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, turns in groupby(rows_of(batches), itemgetter(0)):
            state = template.start
            for _, role, text in turns:
                state, allowed = template.after(state, role)
                head = f"{template.turn}{escaped(role)}{template.text}"
                yield conv_id, state, allowed, [(head, False), (escaped(text), role in template.learned), (template.end, False)]

    whole = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    turns = in_turn(conversations.select(F.col("conv_id").cast("long"), "turn", *whole)).select("conv_id", "role", "text")
    result = "conv_id long, state string, allowed boolean, segments array<struct<text: string, learned: boolean>>"
    return turns.mapInArrow(lambda batches: batches_of(rows(batches), FORMATTED), result)


def read_turns(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """Read ``role`` and ``text`` back from the formatted text, and ``learned``, the text that is learned; keeps the other columns."""
    plain = lambda c: F.regexp_replace(c, r"<\\(\\*)\|", "<$1|")
    marks = [re.escape(m) for m in (template.turn, template.text, template.end)]
    pattern = r"(?s)\A{}(.*?){}(.*){}\z".format(*marks)
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["learned"]), lambda s: s["text"]), "")
    found = formatted.withColumn("formatted", F.array_join("segments.text", ""))
    role, text = (plain(F.regexp_extract("formatted", pattern, i)) for i in (1, 2))
    return found.select("*", role.alias("role"), text.alias("text"), plain(learned).alias("learned")).drop("segments")
