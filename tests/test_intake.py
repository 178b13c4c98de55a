"""Taking in new exports: equal to loading everything at once, whole at any moment, and repeatable."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carelake import jobs
from carelake.plans import cohorts, intake
from carelake.releases import Releases
from carelake.session import run_folder
from carelake.sources.tables import RECORD_TABLES


def counts(spark, database="carelake"):
    names = (*RECORD_TABLES, "purged_conditions", "purged_medications", "rejected_lines", "broken_keys")
    return {name: spark.table(f"{database}.{name}").count() for name in names}


def same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_named_analyses_are_there_for_other_sessions(spark, odd_dir):
    state = run_folder(spark, "test")
    alerts = jobs.export_to_alerts(spark, odd_dir, state=state)
    other = spark.newSession()
    other.sql("USE carelake")
    at = other.sql(f"SELECT * FROM high_risk_alerts_at(TIMESTAMP_NTZ '{jobs.INTAKE_CLOCK}')").collect()
    assert sorted(map(tuple, at)) == sorted(map(tuple, alerts.collect())) and at
    tables = {name: spark.table(f"carelake.{name}") for name in ("patients", "conditions", "encounters")}
    assert same(spark.table("carelake.readmissions"), cohorts.readmissions(tables["encounters"]))
    assert other.table("carelake.risk_stratification").count() == cohorts.risk_stratification(tables["conditions"], tables["encounters"]).count()
    assert other.table("carelake.high_risk_alerts").columns == alerts.columns


def test_ledger_holds_exactly_the_lines_taken_in(spark):
    lines = spark.createDataFrame([(f, n) for f in "ab" for n in (*range(4090, 4100), 7, 9, 5000)], "file string, line_no long")
    odd = F.col("line_no") % 2 == 1
    ledger = intake.taken_lines(lines.where(odd & (F.col("file") == "a")).unionAll(lines.where("file = 'b' and line_no = 7")))
    left = intake.not_taken(lines, ledger)
    assert same(left, lines.where((~odd & (F.col("file") == "a")) | ((F.col("file") == "b") & (F.col("line_no") != 7))))


def test_only_the_folders_of_the_current_release_are_read(spark):
    stored = Releases(spark, run_folder(spark, "test"), ("now",), ("log",))
    for i in range(3):
        stored.publish({"now": spark.range(i, i + 5), "log": spark.range(i * 10, i * 10 + 2)})
    assert sorted(r.id for r in stored.table("now").collect()) == [2, 3, 4, 5, 6] and stored.table("log").count() == 6
    assert stored.table("now").select(F.col("id")).inputFiles()
    with pytest.raises(ValueError):
        stored.publish({"now": spark.range(1)})
    early = stored.store("r9", "now", spark.range(7))
    assert early.count() == 7 and stored.table("now").count() == 5
    stored.publish({"log": spark.range(1)}, "r9", stored=("now",))
    assert stored.table("now").count() == 7 and stored.table("log").count() == 7


def test_broken_keys(spark):
    """Ids and references are made up for the test."""
    rows = {"patients": [("p",), ("P ",), ("q",), (None,)],
            "encounters": [("a", "p"), ("A", "lost"), ("b", None), (None, "Lost "), (None, "q"), ("p", "b")],
            "conditions": [("p",), ("gone",), ("gone",), (None,)], "medications": []}
    columns = {"patients": "Id string", "encounters": "Id string, PATIENT string"}
    t = {name: spark.createDataFrame(some, columns.get(name, "PATIENT string")) for name, some in rows.items()}
    broken = intake._broken_keys(t["patients"], t["encounters"], {name: t[name] for name in ("conditions", "medications")})
    assert {tuple(r) for r in broken.collect()} == {
        ("patients", "Id", "p", 2), ("patients", "Id", None, 1), ("encounters", "Id", "a", 2), ("encounters", "Id", None, 2),
        ("encounters", "PATIENT", "lost", 2), ("encounters", "PATIENT", "b", 1), ("conditions", "PATIENT", "gone", 2),
    }
