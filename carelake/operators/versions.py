"""Choosing one row per key among re-sent versions.

Extracts re-send rows under the same key.  The choice is an aggregate of a
struct whose leading fields are the preference order, so Spark combines
versions map-side before the shuffle and a hot key never reaches one task
with all of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions import norm_key


def pick_one(df: DataFrame, key: Column, prefer: list[Column], key_name: str = "_key") -> DataFrame:
    """One row per ``key``: the row that is greatest by ``prefer`` (NULL lowest).

    Remaining ties are broken by the other columns, so the result does not
    depend on row order.  The output keeps every input column plus
    ``key_name``.
    """
    cols = df.columns
    ranked = [p.alias(f"_p{i}") for i, p in enumerate(prefer)]
    packed = F.struct(*ranked, *[F.col(c) for c in cols]).alias("_row")
    best = (
        df.select(key.alias(key_name), packed)
        .groupBy(key_name)
        .agg(F.max("_row").alias("_row"))
    )
    return best.select(key_name, *[F.col(f"_row.{c}").alias(c) for c in cols])


def _narrow(df: DataFrame, columns: tuple[str, ...], needed: set[str]) -> DataFrame:
    """``df`` with the asked and needed columns only, in its own order; all of them if none is asked for."""
    return df.select(*[c for c in df.columns if c in needed or c in columns]) if columns else df


def current_encounters(encounters: DataFrame, *columns: str) -> DataFrame:
    """One encounter per normalized Id: latest STOP, then highest TOTAL_CLAIM_COST, then latest START.

    ``Id`` and ``PATIENT`` are returned normalized.  Name the ``columns`` that
    the caller uses: the others are then neither read nor shuffled.
    """
    encounters = _narrow(encounters, columns, {"Id", "PATIENT", "STOP", "TOTAL_CLAIM_COST", "START"})
    picked = pick_one(
        encounters,
        norm_key("Id"),
        [F.col("STOP"), F.col("TOTAL_CLAIM_COST"), F.col("START")],
    )
    return picked.withColumn("Id", F.col("_key")).withColumn("PATIENT", norm_key("PATIENT")).drop("_key")


def current_patients(patients: DataFrame, *columns: str) -> DataFrame:
    """One patient per normalized Id: greatest INCOME, then greatest ADDRESS (NULL lowest).

    ``Id`` is returned normalized.  ``columns`` as for encounters.
    """
    patients = _narrow(patients, columns, {"Id", "INCOME", "ADDRESS"})
    picked = pick_one(patients, norm_key("Id"), [F.col("INCOME"), F.col("ADDRESS")])
    return picked.withColumn("Id", F.col("_key")).drop("_key")
