"""Key checks and the orphan purge.

Stored tables carry no enforced keys, so integrity is checked with joins:
semi-joins keep rows with a parent, anti-joins list rows without one, and
only counts ever reach the driver.  Keys compare lower-cased with trailing
spaces removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions import norm_key


def key_set(parent: DataFrame, key: str = "Id", name: str = "_pk") -> DataFrame:
    """The normalized, non-NULL keys of ``parent``, one column ``name``."""
    return parent.select(norm_key(key).alias(name)).where(F.col(name).isNotNull())


def with_parent_flag(child: DataFrame, ref: str, parent: DataFrame, flag: str, key: str = "Id") -> DataFrame:
    """Add boolean ``flag``: the child's ``ref`` matches some parent key (NULL never matches).

    Written as a left outer join against the distinct parent keys, so each
    child row appears exactly once whatever the parent's repeats.
    """
    keys = key_set(parent, key).distinct().withColumn("_hit", F.lit(True))
    # NULL references match nothing; a value of their own each spreads them over all tasks.
    apart = F.concat(F.lit("NULL "), F.xxhash64(*child.columns))
    joined = child.join(keys, F.coalesce(norm_key(ref), apart) == keys["_pk"], "left")
    return joined.select(*[child[c] for c in child.columns], F.coalesce(F.col("_hit"), F.lit(False)).alias(flag))


def kept_rows(child: DataFrame, parent: DataFrame, ref: str = "ENCOUNTER", key: str = "Id") -> DataFrame:
    """Rows whose ``ref`` equals some parent key; a NULL reference is never kept."""
    keys = key_set(parent, key)
    return child.join(keys, norm_key(ref) == keys["_pk"], "left_semi")


def orphan_rows(child: DataFrame, parent: DataFrame, ref: str, key: str = "Id") -> DataFrame:
    """Rows whose non-NULL ``ref`` equals no parent key; a NULL reference passes."""
    keys = key_set(parent, key)
    return child.where(F.col(ref).isNotNull()).join(keys, norm_key(ref) == keys["_pk"], "left_anti")


def purged_rows(child: DataFrame, parent: DataFrame, ref: str = "ENCOUNTER", key: str = "Id") -> DataFrame:
    """Rows to purge: NULL reference or one that matches no parent key."""
    keys = key_set(parent, key)
    return child.join(keys, norm_key(ref) == keys["_pk"], "left_anti")


def purge_split(child: DataFrame, parent: DataFrame, ref: str = "ENCOUNTER", key: str = "Id") -> DataFrame:
    """Every child row once, exactly as read, plus ``kept``."""
    return with_parent_flag(child, ref, parent, "kept", key)


def primary_key_violations(df: DataFrame, key: str = "Id") -> DataFrame:
    """Normalized keys held by two or more rows, plus the NULL key if present.

    ``distinct_versions`` counts distinct whole rows under the key (NULL
    equal to NULL).  Rows are first collapsed to distinct versions with
    their multiplicity, so a key's rows are combined map-side.
    """
    versions = (
        df.withColumn("_k", norm_key(key))
        .groupBy(*df.columns, "_k")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_key = versions.groupBy("_k").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_versions")
    )
    return per_key.where((F.col("rows") >= 2) | F.col("_k").isNull()).select(
        F.col("_k").alias(key), "rows", "distinct_versions"
    )


def repeat_rows(df: DataFrame, key: str = "Id") -> DataFrame:
    """Rows beyond the first per normalized key, plus every row with a NULL key (one-row count)."""
    per_key = df.groupBy(norm_key(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.select(
        F.sum(F.when(F.col("_k").isNull(), F.col("_n")).otherwise(F.col("_n") - 1)).alias("rows")
    ).select(F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


def stay_time_issues(encounters: DataFrame) -> DataFrame:
    """Encounter rows with no end time ('open') or an end before the start."""
    issue = (
        F.when(F.col("STOP").isNull(), F.lit("open"))
        .when(F.col("STOP") < F.col("START"), F.lit("stop_before_start"))
    )
    return encounters.select("Id", "PATIENT", "START", "STOP", issue.alias("issue")).where(
        F.col("issue").isNotNull()
    )


def key_match_counts(df: DataFrame, ref: str, parent: DataFrame, key: str = "Id") -> DataFrame:
    """Split the rows of ``df`` by how ``ref`` meets the parent key.

    One row of counts: ``exact`` (equals a key as written), ``folded`` (equal
    only after lower-casing and removing trailing spaces), ``unmatched`` and
    ``nulls``.  Rows are counted per value before joining, so a value held by
    many rows is one row there.
    """
    exact = parent.select(F.col(key).alias("_ex")).where(F.col("_ex").isNotNull()).distinct()
    folded = key_set(parent, key, "_fo").distinct()
    j = (
        df.groupBy(F.col(ref).alias("_r")).agg(F.count(F.lit(1)).alias("_n"))
        .join(exact, F.col("_r") == exact["_ex"], "left")
        .join(folded, norm_key("_r") == folded["_fo"], "left")
    )
    kind = (
        F.when(F.col("_r").isNull(), "nulls")
        .when(F.col("_ex").isNotNull(), "exact")
        .when(F.col("_fo").isNotNull(), "folded")
        .otherwise("unmatched")
    )
    counts = j.select(kind.alias("_kind"), "_n").agg(
        *[F.coalesce(F.sum(F.when(F.col("_kind") == k, F.col("_n"))), F.lit(0)).alias(k) for k in ("exact", "folded", "unmatched", "nulls")]
    )
    return counts


def duplicate_stats(df: DataFrame) -> DataFrame:
    """Rows, distinct rows, duplicate rows and repeated groups of a keyless table."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.sum("_n").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count(F.when(F.col("_n") > 1, 1)).alias("repeated_groups"),
    ).select(
        F.coalesce("rows", F.lit(0)).alias("rows"),
        "distinct_rows",
        (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).alias("duplicate_rows"),
        "repeated_groups",
    )


def cross_patient_mismatch(conditions: DataFrame, medications: DataFrame, encounters: DataFrame) -> DataFrame:
    """Condition and medication rows whose patient is none of their encounter's patients.

    The encounter side is first reduced to one row per encounter Id with
    the set bounds of its non-NULL patients, so the join is one-to-one per
    fact row whatever the encounter's repeats.
    """
    enc = (
        encounters.where(F.col("PATIENT").isNotNull())
        .groupBy(norm_key("Id").alias("_eid"))
        .agg(F.collect_set(norm_key("PATIENT")).alias("_pats"), F.min(norm_key("PATIENT")).alias("encounter_patient"))
    )
    facts = conditions.select(
        F.lit("conditions").alias("source"), "PATIENT", "ENCOUNTER", "CODE", F.col("START").cast("timestamp_ntz").alias("START")
    ).unionByName(
        medications.select(F.lit("medications").alias("source"), "PATIENT", "ENCOUNTER", "CODE", "START")
    ).where(F.col("PATIENT").isNotNull() & F.col("ENCOUNTER").isNotNull())
    j = facts.join(enc, norm_key("ENCOUNTER") == enc["_eid"])
    return j.where(~F.array_contains("_pats", norm_key("PATIENT"))).select(
        "source", norm_key("PATIENT").alias("PATIENT"), norm_key("ENCOUNTER").alias("ENCOUNTER"),
        "encounter_patient", "CODE", "START",
    )
