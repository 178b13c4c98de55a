"""Ingest and missed alerts on small records made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from hashlib import sha256

from carelake.plans import ingest
from carelake.session import run_folder
from carelake.store import publish
from carelake.streaming import missed_alerts


def _records(spark, patients, encounters, facts):
    return (
        spark.createDataFrame(patients, "Id string"), spark.createDataFrame(encounters, "Id string, PATIENT string"),
        spark.createDataFrame(facts, "PATIENT string, ENCOUNTER string"), spark.createDataFrame([], "PATIENT string, ENCOUNTER string"),
    )


def test_ingest_reports_in_order_and_publishes_only_clean_tables(spark):
    facts = [("p", "e"), ("P ", "E "), ("p", "e"), ("nobody", "e"), ("nobody", "gone"), (None, "e"), ("p", None)]
    report = ingest.ingest(spark, *_records(spark, [("p",), ("P ",), (None,)], [("e", "p"), ("f", "q"), ("g", None)], facts), database="failing")
    assert [tuple(r) for r in report.collect()] == [
        ("rows_in", "patients", 3, "info"), ("rows_in", "encounters", 3, "info"), ("rows_in", "conditions", 7, "info"), ("rows_in", "medications", 0, "info"),
        ("pk_repeats", "patients", 2, "fail"), ("pk_repeats", "encounters", 0, "ok"),
        ("purged", "conditions", 2, "info"), ("purged", "medications", 0, "info"), ("kept", "conditions", 5, "info"), ("kept", "medications", 0, "info"),
        ("fk_patient", "encounters", 1, "fail"), ("fk_patient", "conditions", 1, "fail"), ("fk_patient", "medications", 0, "ok"),
        ("fk_encounter", "conditions", 0, "ok"), ("fk_encounter", "medications", 0, "ok"),
    ]
    assert spark.table("failing.purged_conditions").count() == 2
    assert not spark.catalog.tableExists("failing.conditions")
    ingest.ingest(spark, *_records(spark, [("p",)], [("e", "p")], [("p", "e"), ("p", None)]), database="clean")
    assert [tuple(r) for r in spark.table("clean.conditions").collect()] == [("p", "e")]


def test_a_table_takes_new_columns_in_one_step(spark):
    publish(spark, spark.range(3), "grown", "clean")
    publish(spark, spark.table("clean.grown").selectExpr("id", "id * 2 AS twice"), "grown", "clean")
    assert sorted(map(tuple, spark.table("clean.grown").collect())) == [(0, 0), (1, 2), (2, 4)]


def test_missed_alerts_judge_each_copy_by_its_own_hour(spark):
    noon = datetime(2024, 5, 1, 12)

    def at(minutes):
        return noon + timedelta(minutes=minutes)

    def body(n, systolic):
        return json.dumps({"patient_cohort": {"patient_id": f"PT-{n}"}, "clinical_encounter": {"vitals_validation": {"systolic_bp": systolic, "diastolic_bp": 70}}})

    a, b, calm = body("a", 150), body("b", 135), body("c", 120)
    key = {x: sha256(x.encode()).hexdigest() for x in (a, b, calm)}
    events = [(1, at(0), a), (2, at(90), a), (3, at(5), b), (4, at(0), calm), (5, at(200), b), (6, at(1), "no event")]
    log = [(key[a], at(60), 200), (key[a], at(151), 200), (key[b], at(5), 500), (key[b], at(30), 201), (key[b], at(4), 200), (key[b], at(260), None)]
    source, state = run_folder(spark, "test"), run_folder(spark, "test")
    kinds = {"events": "event_offset long, received_at timestamp_ntz, body string", "log": "event_key string, attempted_at timestamp_ntz, status_code int"}

    def take(events, log):
        for name, rows in (("events", events), ("log", log)):
            spark.createDataFrame(rows, kinds[name]).coalesce(1).write.mode("append").parquet(f"{source}/{name}")
        missed_alerts.follow(*[spark.readStream.schema(kinds[n]).parquet(f"{source}/{n}") for n in kinds], state)
        return sorted((r.event_offset, r.patient_id, r.deadline, r.attempts) for r in missed_alerts.missed(spark, state).collect())

    take(events[:2], log[2:])
    assert take(events[2:], log[:2]) == [(2, "PT-a", at(150), 0), (3, "PT-b", at(65), 2)]
