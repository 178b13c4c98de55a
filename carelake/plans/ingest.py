"""Ingest: clean the four record extracts, check keys, publish and report.

Each condition and medication is marked once, with whether its encounter and
its patient exist, and stored so; the purge, the key checks and the published
tables all come from that copy.  Every check runs before anything is
published.  The report is a handful of counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake import store
from carelake.functions import norm_key
from carelake.operators.integrity import orphan_rows, with_parent_flag
from carelake.sources import landing
from carelake.sources.tables import ALL_INPUT_TABLES, RECORD_TABLES
from carelake.store import keep

#: The checks in the order of the report.
CHECKS = ("rows_in", "pk_repeats", "purged", "kept", "fk_patient", "fk_encounter")
INFO_CHECKS = ("rows_in", "purged", "kept")


def _marked(facts: DataFrame, patients: DataFrame, encounters: DataFrame) -> DataFrame:
    """The rows with ``_kept`` (the encounter exists) and ``_known`` (so does the patient), stored."""
    return keep(with_parent_flag(with_parent_flag(facts, "ENCOUNTER", encounters, "_kept"), "PATIENT", patients, "_known"), "ingest")


def _part(marked: DataFrame, kept: bool) -> DataFrame:
    return marked.where(F.col("_kept") == kept).drop("_kept", "_known")


def _report(patients: DataFrame, encounters: DataFrame, marked: dict[str, DataFrame]) -> DataFrame:
    """Rows of each check and table, in the order of ``CHECKS`` and of the tables."""
    counts = []
    for table, rows in (("patients", patients), ("encounters", encounters)):
        per_key = rows.groupBy(norm_key("Id").alias("k")).agg(F.count(F.lit(1)).alias("n"))
        repeats = F.sum(F.when(F.col("k").isNull(), F.col("n")).otherwise(F.col("n") - 1))
        counts.append((table, per_key.agg(F.sum("n").alias("rows_in"), repeats.alias("pk_repeats"))))
    counts.append(("encounters", orphan_rows(encounters, patients, "PATIENT").agg(F.count(F.lit(1)).alias("fk_patient"))))
    for table, rows in marked.items():
        counts.append((table, rows.agg(
            F.count(F.lit(1)).alias("rows_in"), F.count_if(~F.col("_kept")).alias("purged"), F.count_if("_kept").alias("kept"),
            F.count_if(F.col("_kept") & F.col("PATIENT").isNotNull() & ~F.col("_known")).alias("fk_patient"),
            F.lit(0).alias("fk_encounter"),  # the purge leaves none
        )))
    out = None
    for table, row in counts:
        checks = F.array(*[
            F.struct(
                F.lit(CHECKS.index(c) * len(RECORD_TABLES) + list(RECORD_TABLES).index(table)).alias("place"), F.lit(c).alias("check"),
                F.lit(table).alias("table_name"), F.coalesce(F.col(c), F.lit(0)).cast("long").alias("rows"),
            ) for c in row.columns
        ])
        part = row.select(F.inline(checks))
        out = part if out is None else out.unionByName(part)
    status = F.when(F.col("check").isin(*INFO_CHECKS), "info").when(F.col("rows") == 0, "ok").otherwise("fail")
    return keep(out.withColumn("status", status), "ingest").orderBy("place").drop("place")


def ingest(
    spark: SparkSession,
    patients: DataFrame,
    encounters: DataFrame,
    conditions: DataFrame,
    medications: DataFrame,
    database: str = store.DEFAULT_DATABASE,
) -> DataFrame:
    """Run every check, publish purged rows as ``purged_<table>``, and the cleaned tables when nothing fails.

    Returns the stored count report, in check order.
    """
    marked = {"conditions": _marked(conditions, patients, encounters), "medications": _marked(medications, patients, encounters)}
    report = _report(patients, encounters, marked)
    for table, rows in marked.items():
        store.publish(spark, _part(rows, False), f"purged_{table}", database)
    if not report.where("status = 'fail'").limit(1).count():
        store.publish(spark, patients, "patients", database)
        store.publish(spark, encounters, "encounters", database)
        for table, rows in marked.items():
            store.publish(spark, _part(rows, True), table, database)
    return report


def full_refresh(spark: SparkSession, tables: dict[str, DataFrame], database: str = store.DEFAULT_DATABASE) -> DataFrame:
    """Replace the stored copy of every table, unchanged; one row per table with rows and columns stored."""
    out = None
    for name in ALL_INPUT_TABLES:
        if name not in tables:
            continue
        full = store.publish(spark, tables[name], name, database)
        stored = spark.table(full)
        row = stored.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(len(stored.columns)).cast("int").alias("n_columns")
        )
        out = row if out is None else out.unionByName(row)
    return out


def load_export_folder(spark: SparkSession, folder: str, multiline: bool = False) -> DataFrame:
    """Load a folder of CSV export files, subfolders included, into typed tables; one row of counts per table.

    The rows become the tables ``carelake.loaded_<table>``; lines that break a
    rule are set aside in ``carelake.rejected_lines`` with their file and reason.
    A file that isn't named after its table or whose header doesn't fit is refused whole.
    With ``multiline``, quoted text may hold line breaks.
    """
    lines = landing.read_exports(spark, folder, multiline)
    checked = keep(landing.checked_lines(lines), "exports")
    for table in RECORD_TABLES:
        store.publish(spark, landing.accepted(checked, table), f"loaded_{table}")
    store.publish(spark, landing.rejected(checked), "rejected_lines")
    good = landing.loaded_files(lines).select("file", F.lit(True).alias("_loaded"))
    files = landing.header_check(lines).join(good, "file", "left").groupBy("table_name").agg(
        F.count("_loaded").alias("files_loaded"), F.count_if(F.col("_loaded").isNull()).alias("files_refused")
    )
    loaded = None
    for table in RECORD_TABLES:
        rows = spark.table(f"{store.DEFAULT_DATABASE}.loaded_{table}").agg(F.count("*").alias("rows_loaded"))
        rows = rows.select(F.lit(table).alias("table_name"), "rows_loaded")
        loaded = rows if loaded is None else loaded.union(rows)
    rejected = spark.table(f"{store.DEFAULT_DATABASE}.rejected_lines").groupBy("table_name").agg(F.count("*").alias("rows_rejected"))
    counts = ("files_loaded", "files_refused", "rows_loaded", "rows_rejected")
    return loaded.join(files, "table_name", "left").join(rejected, "table_name", "left").select(
        "table_name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts]
    )
