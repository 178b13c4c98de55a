"""Upserting landing rows into a stored table by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions import norm_key
from carelake.operators.versions import pick_one


def upsert(table: DataFrame, landing: DataFrame, key: str = "Id", order: tuple[str, ...] = ("file", "line_no")) -> DataFrame:
    """Replace every table row of a key that has landing rows by the newest landing row.

    Keys compare normalized.  The newest landing row is the greatest by
    ``order``; table rows of other keys stay as they are, repeats included.
    The result has the table's columns plus ``origin`` ('landing' or
    'table').  Upserting the same landing rows again changes nothing.
    """
    base = [c for c in table.columns if c != "origin"]
    newest = pick_one(landing, norm_key(key), [F.col(c) for c in order], key_name="_k")
    incoming = newest.select(*base, F.lit("landing").alias("origin"))
    keys = newest.select("_k")
    kept = table.join(keys, norm_key(table[key]) == keys["_k"], "left_anti")
    origin = F.coalesce(F.col("origin"), F.lit("table")) if "origin" in table.columns else F.lit("table")
    return kept.select(*base, origin.alias("origin")).unionByName(incoming)


#: Columns that tell which landing line a stored row came from; NULL for other rows.
SOURCE = {"file": "source_file", "line_no": "source_line"}


def with_source(table: DataFrame) -> DataFrame:
    """Rows that came from no landing line."""
    return table.withColumns({"source_file": F.lit(None).cast("string"), "source_line": F.lit(None).cast("long")})


def upsert_lines(stored: DataFrame, landing: DataFrame, key: str = "Id") -> DataFrame:
    """``upsert`` for landing rows that arrive bit by bit: a stored row gives way only to a newer line.

    ``stored`` and the result have the columns of ``with_source``.  The order in
    which lines arrive doesn't matter, nor do lines that arrive again.
    """
    incoming = landing.withColumnsRenamed(SOURCE).select(*stored.columns)
    keys = incoming.select(norm_key(key).alias("_k")).distinct()
    same = norm_key(stored[key]) == keys["_k"]
    earlier = stored.where("source_file is not null").join(keys, same, "left_semi")
    newest = pick_one(incoming.unionByName(earlier), norm_key(key), [F.col(c) for c in SOURCE.values()])
    return stored.join(keys, same, "left_anti").unionByName(newest.select(*stored.columns))
