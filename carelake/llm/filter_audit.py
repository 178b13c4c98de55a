"""How text filters overlap: what each removes in every order in which they can be applied.

Five filters judge a text: A too short, B too few different words, C too many
capitals, D markup characters, E a copy of a document with a smaller id.  The
audit counts documents by the set of filters they fail, and from these few
counts follows what each filter removes at each step of each order.

Copies are found in compressed tries of whole texts.  Each task first puts its
own documents into a trie: all but the smallest id of a text are copies, however
many there are.  The remaining ones meet in tries that each hold the texts of a
range of prefixes; a prefix under which too much text lies is lengthened.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.ordered_rows import batches_of, rows_of
from carelake.llm.text_trie import TextTrie
from carelake.store import keep

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
EVERY_BYTE = bytes(range(256))
NOT_CAPITAL = EVERY_BYTE.translate(None, bytes(range(65, 91)))
NOT_MARKUP = EVERY_BYTE.translate(None, b"#$%&*|")

#: Characters that a trie holds before it is emptied; under one prefix may lie an eighth of them.
TRIE_CHARS = 32 << 20
#: Characters of the shortest prefixes, and how much longer they get at a time.
PREFIX, LONGER = 8, 8

FAILED = pa.schema([("doc_id", pa.int64()), ("part", pa.string()), ("failed", pa.int32())])
FOUND = FAILED.append(pa.field("text", pa.string()))


def failed_rules(text: str) -> int:
    """The filters A to D that a text fails, as bits."""
    data = text.encode()
    words = data.split()
    failed = (
        len(words) < 200, 100 * len(set(words)) < 50 * len(words),
        100 * len(data.translate(None, NOT_CAPITAL)) > 3 * len(text), bool(data.translate(None, NOT_MARKUP)),
    )
    return sum(1 << i for i, f in enumerate(failed) if f)


def _judged(rows: Iterator[tuple], limit: int) -> Iterator[tuple]:
    """``id, part, failed, text`` of ``id, part, failed, text, prefix``; copies of smaller ids fail E and come without text.

    A trie of over ``limit`` characters is emptied where the prefix changes.
    """
    trie, last = TextTrie(), None
    for number, part, failed, text, prefix in rows:
        if trie.size > limit and prefix != last:
            yield from _smallest(trie)
            trie = TextTrie()
        last = prefix
        for row in trie.insert(text, math.inf if number is None else number, (number, part, failed)):
            yield row[0], row[1], row[2] | COPY, None
    yield from _smallest(trie)


def _smallest(trie: TextTrie) -> Iterator[tuple]:
    return ((*row, text) for text, node in trie.texts() for row in node.rows)


def _within_task(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """All documents with what they fail; ``text`` only where another task may hold a copy with a smaller id."""

    rows = ((number, part, failed_rules(text), text, place) for place, (number, part, text) in enumerate(rows_of(batches)))
    yield from batches_of(_judged(rows, limit), FOUND)


def _of_all_tasks(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """What each document fails, from rows sorted by prefix: texts under different prefixes differ."""
    yield from batches_of((row[:3] for row in _judged(rows_of(batches), limit)), FAILED)


def with_prefix(texts: DataFrame, limit: int) -> DataFrame:
    """Add ``prefix``: the start of the text, long enough that under one prefix lie at most ``limit`` characters.

    Only equal texts can be more; there is one per task of those.  The joins
    meet at most one row per ``limit`` characters of text.
    """
    length = PREFIX
    found = texts.withColumn("prefix", F.left("text", F.lit(length)))
    while True:
        per_prefix = found.where(F.length("prefix") == length).groupBy("prefix").agg(F.sum(F.length("text")).alias("chars"))
        heavy = keep(per_prefix.where(F.col("chars") > limit).select("prefix", F.lit(True).alias("_heavy")), "prefixes")
        if heavy.isEmpty():
            return found
        length *= LONGER
        longer = F.when(F.col("_heavy"), F.left("text", F.lit(length))).otherwise(F.col("prefix"))
        found = found.join(heavy, "prefix", "left").withColumn("prefix", longer).drop("_heavy")


def failed_filters(docs: DataFrame, part: str = "lang", limit: int = TRIE_CHARS) -> DataFrame:
    """``doc_id``, ``part`` and ``failed`` (bit i for filter i) of every document.

    A NULL text or part counts as empty.  A document without an id counts as
    having the largest.  Memory: about four bytes for each of ``limit`` characters,
    twice, and fifty times the longest text.
    """
    empty, result = F.lit(""), "doc_id long, part string, failed int"
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col(part).cast("string"), empty).alias("part"), F.coalesce("text", empty).alias("text"))
    found = keep(rows.mapInArrow(partial(_within_task, limit=limit), f"{result}, text string"), "copies")
    open_ = with_prefix(found.where("text is not null"), limit // 8)
    open_ = open_.repartitionByRange("prefix").sortWithinPartitions("prefix").select(*FOUND.names, "prefix")
    return found.where("text is null").drop("text").union(open_.mapInArrow(partial(_of_all_tasks, limit=limit), result))


def _bits(letters: Column) -> Column:
    return sum((F.when(letters.contains(f), 1 << i).otherwise(0) for i, f in enumerate(FILTERS)), F.lit(0))


def audit(docs: DataFrame, labels: DataFrame, part: str = "lang", limit: int = TRIE_CHARS) -> DataFrame:
    """What each filter does at each ``step`` (from 1) of each ``filter_order``, per part of the documents.

    ``kept`` documents remain after the step and ``removed`` ones go in it.
    ``redundant`` ones fail its filter but went earlier; ``unique_fails`` fail
    no other filter.  ``good_lost`` and ``toxic_lost`` are removed ones with
    that label (``quality`` or ``toxic`` is 1 in any row of ``labels``).
    ``shapley`` is what the filter removes, summed over all orders.  Documents
    without rows give no rows.
    """
    marks = labels.groupBy("doc_id").agg(*[F.max((F.coalesce(c, F.lit(0)) == 1).cast("int")).alias(f"_{c}") for c in ("quality", "toxic")])
    counts = failed_filters(docs, part, limit).join(marks, "doc_id", "left").groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("n"), *[F.coalesce(F.sum(f"_{c}"), F.lit(0)).alias(c) for c in ("quality", "toxic")]
    )
    # At most 32 sets of failed filters per part.
    per_part = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "quality", "toxic")).alias("sets"))
    orders = F.array(*[F.lit("".join(p)) for p in permutations(FILTERS)])
    steps = per_part.select("part", "sets", F.explode(orders).alias("filter_order")).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step")
    )
    order, step = F.col("filter_order"), F.col("step")
    steps = steps.select("*", _bits(order.substr(step, F.lit(1))).alias("own"), _bits(F.left(order, step - 1)).alias("before"))

    def total(chosen, value=lambda s: s["n"]) -> Column:
        hits = F.filter("sets", chosen)
        return F.aggregate(hits, F.lit(0).cast("long"), lambda t, s: t + value(s).cast("long"))

    fails = lambda s: s["failed"].bitwiseAND(F.col("own")) > 0
    went = lambda s: s["failed"].bitwiseAND(F.col("before")) > 0
    removed = lambda s: fails(s) & ~went(s)
    orders_each = len(list(permutations(FILTERS)))
    return steps.select(
        "part", "filter_order", "step",
        total(lambda s: ~fails(s) & ~went(s)).alias("kept"), total(removed).alias("removed"),
        total(lambda s: fails(s) & went(s)).alias("redundant"), total(lambda s: s["failed"] == F.col("own")).alias("unique_fails"),
        total(removed, lambda s: s["quality"]).alias("good_lost"), total(removed, lambda s: s["toxic"]).alias("toxic_lost"),
        # Each of the k filters that a document fails removes it in one of k orders.
        total(fails, lambda s: s["n"] * (F.lit(orders_each) / F.bit_count(s["failed"]))).alias("shapley"),
    )
