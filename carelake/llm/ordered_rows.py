"""Streams of rows in the order of their groups, such as the turns of conversations."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows and characters of text in a record batch, about.
BATCH_ROWS, BATCH_CHARS = 10_000, 4 << 20


def in_turn(conversations: DataFrame) -> DataFrame:
    """The turns of each conversation together in one task and in order, NULL turns first.

    Turns with the same number are ordered by role and by a hash of their text.
    """
    order = ("conv_id", "turn", "role", "digest")
    return conversations.withColumn("digest", F.md5("text")).repartition("conv_id").sortWithinPartitions(*order)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))


def batches_of(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Record batches of the rows, cut where they hold enough rows or text."""
    out, chars = [], 0
    for row in rows:
        out.append(row)
        chars += sum(len(v) for v in row if isinstance(v, str))
        if len(out) >= BATCH_ROWS or chars >= BATCH_CHARS:
            yield _batch(out, schema)
            out, chars = [], 0
    if out:
        yield _batch(out, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def digests(ordered: DataFrame, *texts: str) -> DataFrame:
    """Per ``conv_id`` the number of ``rows``, and the ``<column>_chars`` and ``<column>_sha256`` of each text column.

    The rows must already come in order, each conversation within one task; its
    texts are hashed on end as they pass, so that none is held.  A NULL text is
    empty.
    """
    fields = [pa.field("conv_id", pa.int64()), pa.field("rows", pa.int64())]
    for c in texts:
        fields += [pa.field(f"{c}_chars", pa.int64()), pa.field(f"{c}_sha256", pa.string())]
    schema = pa.schema(fields)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for key, rows in groupby(rows_of(batches), itemgetter(0)):
            n, chars, hashes = 0, [0] * len(texts), [sha256() for _ in texts]
            for row in rows:
                n += 1
                for i, text in enumerate(row[1:]):
                    if text:
                        chars[i] += len(text)
                        hashes[i].update(text.encode())
            yield key, n, *(v for c, h in zip(chars, hashes) for v in (c, h.hexdigest()))

    types = {pa.int64(): "long", pa.string(): "string"}
    result = ", ".join(f"{f.name} {types[f.type]}" for f in schema)
    return ordered.select(F.col("conv_id").cast("long"), *texts).mapInArrow(lambda batches: batches_of(found(batches), schema), result)
