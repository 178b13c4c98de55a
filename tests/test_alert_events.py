"""Alert messages from body to routed briefing, and payloads back to bodies; all people and messages are made up for the tests."""

from __future__ import annotations

import json
from datetime import date, datetime
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from carelake import jobs
from carelake.operators.versions import current_encounters
from carelake.plans import cohorts, operations

GOOD = {
    "metadata": {"source_pipeline": "p", "timestamp_utc": "2024-03-01T10:00:00.5Z", "environment": "é"},
    "patient_cohort": {"patient_id": "PT-1", "age": 70, "zip_code": "01234", "comorbid_risk_flags": {"type_2_diabetes": True, "hypertension": True}},
    "clinical_encounter": {
        "encounter_id": "ENC-A ", "encounter_type": "inpatient", "primary_dx_code": "E11", "primary_dx_description": "Zucker – krank",
        "vitals_validation": {"systolic_bp": 135, "diastolic_bp": 70, "status": "PENDING"},
    },
    "pipeline_audit": {"human_in_the_loop_required": None, "data_normalization_accuracy": 1},
}
ARRIVED = datetime(2024, 3, 1, 10, 1)


def changed(**leaves) -> str:
    """``GOOD`` as text, with some leaves changed."""
    def walk(part):
        return {k: walk(v) if isinstance(v, dict) else leaves.get(k, v) for k, v in part.items()}
    return json.dumps(walk(GOOD))


def feed(spark, bodies):
    return spark.createDataFrame([(i, ARRIVED, b) for i, b in enumerate(bodies)], "event_offset long, received_at timestamp_ntz, body string")


def test_calendar_of_each_encounter(spark):
    rows = [("x", "p", datetime(2024, 12, 29, 23, 59), "Inpatient "), ("x", "p", datetime(2024, 12, 29, 23, 59), "Inpatient "), ("y", None, datetime(2024, 2, 29), None)]
    got = operations.encounters_with_calendar(spark.createDataFrame(rows, "Id string, PATIENT string, START timestamp_ntz, ENCOUNTERCLASS string"))
    want = [("x", "p", "inpatient", date(2024, 12, 29), 2024, 4, 12, date(2024, 12, 1), 7)] * 2 + [("y", None, None, date(2024, 2, 29), 2024, 1, 2, date(2024, 2, 1), 4)]
    assert sorted(map(tuple, got.collect())) == want


def test_recent_encounters_are_the_current_ones_of_the_last_days(spark):
    """Versions of one encounter, made up: earlier and later ones, equal ones, and ones without an Id, patient or time."""
    early, late, edge = "2024-01-05 08:00:00", "2024-06-20 08:00:00", "2024-05-31 12:00:00"
    versions = [
        ("a", late, late, "p", "x", 1), ("A ", early, "2024-06-25 00:00:00", "p", "y", 1),  # begins early, but ends last
        ("b", early, early, "p", "x", 1), ("b", late, late, "q", "y", 1), ("b", late, late, "Q ", "z", 1),
        ("c", early, None, "p", "x", 5), ("c", late, None, "p", "y", 5), ("c", None, None, "p", "z", 5),
        ("d", edge, edge, None, "x", None), ("e", "2024-05-31 11:59:59", late, "p", "x", 1), ("f", None, late, "p", "x", 1),
        (None, late, late, "p", "x", 1), (None, early, early, "p", "y", 9), ("g", late, late, "p", None, 1), ("g", late, late, "p", None, 1),
    ]
    names = "Id string, START string, STOP string, PATIENT string, ENCOUNTERCLASS string, TOTAL_CLAIM_COST int"
    table = spark.createDataFrame(versions, names).withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("START", "STOP")})
    for rows in (table, table.limit(0)):
        want = current_encounters(rows).where(F.col("START") >= F.lit(edge).cast("timestamp_ntz"))
        got = cohorts.recent_current_encounters(rows, "2024-06-30 12:00:00")
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
    assert sorted(r.Id or "" for r in cohorts.recent_current_encounters(table, "2024-06-30 12:00:00").collect()) == ["", "b", "c", "d", "g"]


def test_payloads_tell_of_the_latest_of_all_encounters(spark, odd_dir):
    latest = {r.patient_id: r for r in jobs.latest_encounter(spark, odd_dir).collect()}
    payloads = jobs.alert_payloads(spark, odd_dir).collect()
    assert payloads
    for r in payloads:
        e = latest[r.PatientID]
        assert (r.encounter_id, r.encounter_type, r.primary_dx_code) == (e.encounter_id and f"ENC-{e.encounter_id}", e.ENCOUNTERCLASS, e.REASONCODE)
