"""From new CSV exports to the stored records and the analyses on them.

Each run takes in the landing lines that no earlier run has seen: it loads
them, sets bad ones aside, brings patients and encounters up to date, adds the
conditions and medications whose encounter exists, and releases all of it in
one step.  A ledger of the lines taken in belongs to the same release, so a
repeated run adds nothing, and one that was stopped has taken in nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions import norm_key
from carelake.operators.integrity import orphan_rows, with_parent_flag
from carelake.operators.merge import SOURCE, upsert_lines, with_source
from carelake.plans import views
from carelake.releases import Releases, new_release
from carelake.sources import landing
from carelake.sources.tables import RECORD_TABLES
from carelake.store import DEFAULT_DATABASE, keep

MERGED = ("patients", "encounters")
FACTS = ("conditions", "medications")
#: Line numbers that share a row of the ledger.
BLOCK = 4096


def records(spark: SparkSession, folder: str) -> Releases:
    """The stored records under ``folder`` and what was set aside on the way."""
    return Releases(spark, folder, (*MERGED, "broken_keys", *[f"purged_{t}" for t in FACTS]), (*FACTS, "rejected_lines", "taken_lines"))


def taken_lines(lines: DataFrame) -> DataFrame:
    """The ledger of these lines: per file and block of line numbers the first, the last and those missing between."""
    numbers = lines.groupBy("file", F.floor(F.col("line_no") / BLOCK).alias("block")).agg(
        F.min("line_no").alias("low"), F.max("line_no").alias("high"), F.collect_set("line_no").alias("_found")
    )
    return numbers.select("file", "block", "low", "high", F.array_except(F.sequence("low", "high"), "_found").alias("missing"))


def not_taken(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """The lines that the ledger doesn't hold."""
    taken = ledger.withColumnRenamed("file", "_file")
    number = lines["line_no"]
    same = (lines["file"] == taken["_file"]) & (F.floor(number / BLOCK) == taken["block"])
    return lines.join(taken, same & number.between(taken["low"], taken["high"]) & ~F.array_contains(taken["missing"], number), "left_anti")


def _broken_keys(patients: DataFrame, encounters: DataFrame, facts: dict[str, DataFrame]) -> DataFrame:
    """Values that break a key: NULL or repeated Ids, and references to no patient, with their number of rows."""
    found = None
    for name, table in (("patients", patients), ("encounters", encounters)):
        ids = table.groupBy(norm_key("Id").alias("value")).agg(F.count(F.lit(1)).alias("rows")).where("value is null or rows > 1")
        part = ids.select(F.lit(name).alias("table_name"), F.lit("Id").alias("column_name"), "value", "rows")
        found = part if found is None else found.union(part)
    for name, table in (("encounters", encounters), *facts.items()):
        lost = orphan_rows(table, patients, "PATIENT").groupBy(norm_key("PATIENT").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
        found = found.union(lost.select(F.lit(name), F.lit("PATIENT"), "value", "rows"))
    return found


def take_in(
    spark: SparkSession, lines: DataFrame, folder: str, existing: dict[str, DataFrame] | None = None, database: str = DEFAULT_DATABASE
) -> Releases:
    """Bring the lines (``file, line_no, line``) into the records under ``folder``, and name the tables and analyses in ``database``.

    ``existing`` are the four record tables to begin with; they are read by the
    first run only.  Each file's header must be among the lines.
    ``rejected_lines`` tells why a line was refused, ``purged_*`` holds rows
    without an encounter, ``broken_keys`` the keys that don't hold.
    """
    stored = records(spark, folder)
    first = not stored.exist()
    lines = lines.select("file", "line_no", "line")
    data = lines.where("line_no != 1")
    new = keep(data if first else not_taken(data, stored.table("taken_lines")), "intake")
    if first or not new.isEmpty():
        checked = keep(landing.checked_lines(new.union(lines.where("line_no = 1"))), "intake")
        _release(stored, checked, new, existing if first else None)
    stored.register(database, hidden=dict.fromkeys(MERGED, tuple(SOURCE.values())))
    views.register(spark, {name: f"`{database}`.`{name}`" for name in (*MERGED, "conditions")}, database=database)
    return stored


def _release(stored: Releases, checked: DataFrame, new: DataFrame, existing: dict[str, DataFrame] | None) -> None:
    loaded = {name: landing.accepted(checked, name) for name in RECORD_TABLES}
    release, merged, tables = new_release(), {}, {}
    for name in MERGED:
        before = with_source(existing[name]) if existing else stored.table(name)
        merged[name] = stored.store(release, name, upsert_lines(before, loaded[name]))
    for name in FACTS:
        columns = [c.name for c in RECORD_TABLES[name]]
        added = loaded[name].select(*columns)
        # Rows set aside before are looked at again, as their encounter may have come since.
        added = added.union(existing[name].select(*columns) if existing else stored.table(f"purged_{name}"))
        marked = keep(with_parent_flag(added, "ENCOUNTER", merged["encounters"], "_kept"), "intake")
        tables[name], tables[f"purged_{name}"] = (marked.where(c).drop("_kept") for c in ("_kept", "not _kept"))
    facts = {name: tables[name] if existing else stored.table(name).union(tables[name]) for name in FACTS}
    tables["broken_keys"] = _broken_keys(merged["patients"], merged["encounters"], facts)
    tables["rejected_lines"] = landing.rejected(checked)
    tables["taken_lines"] = taken_lines(new)
    stored.publish(tables, release, stored=MERGED)
