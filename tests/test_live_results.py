"""Views, streams, delivery and purges as their users see them; all records here are made up for the tests."""

from __future__ import annotations

import http.client
import io
import urllib.error
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from carelake import jobs
from carelake.operators import integrity
from carelake.plans import delivery, operations, risk_model
from carelake.session import run_folder

ENCOUNTER = "Id string, PATIENT string, START timestamp_ntz, STOP timestamp_ntz, TOTAL_CLAIM_COST decimal(10,2), ENCOUNTERCLASS string"


def test_views_equal_the_analyses_and_see_new_rows(spark, small_dir, odd_dir):
    folder = run_folder(spark, "test")
    for name in ("patients", "encounters", "conditions"):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    before = {r.view_name: r.rows for r in jobs.register_views(spark, folder).collect()}
    for name in before:
        view, want = spark.table(name), getattr(jobs, name)(spark, folder)
        assert view.columns == want.columns
        assert view.exceptAll(want).count() == want.exceptAll(view).count() == 0, name
    new = spark.read.parquet(f"{small_dir}/encounters.parquet").where("lower(rtrim(ENCOUNTERCLASS)) = 'inpatient'")
    new.withColumn("Id", F.concat(F.lit("new-"), "Id")).write.mode("append").parquet(f"{folder}/encounters.parquet")
    assert spark.table("readmissions").count() > before["readmissions"]


def test_version_choice_reads_only_what_is_needed(spark, small_dir):
    plan = operations.patient_volume(spark.read.parquet(f"{small_dir}/encounters.parquet"))._jdf.queryExecution().toString()
    schema = plan.rpartition("ReadSchema: ")[2].splitlines()[0]
    assert "ENCOUNTERCLASS" in schema and "DESCRIPTION" not in schema and "PAYER" not in schema


class CutPage(io.BytesIO):
    def read(self, *args):
        raise http.client.IncompleteRead(b"half")


def test_every_failed_reply_gives_a_receipt(monkeypatch):
    def fail(error):
        def open_(*args, **kwargs):
            raise error
        monkeypatch.setattr(delivery.urllib.request, "urlopen", open_)
        return delivery.http_transport("http://receiver.example", b"{}", {}, 1.0)

    assert fail(urllib.error.HTTPError("u", 503, "Busy", {}, CutPage())) == (503, "Busy", None)
    for error in (http.client.BadStatusLine("?"), http.client.IncompleteRead(b""), TimeoutError("late"), urllib.error.URLError("no route")):
        status, reason, body = fail(error)
        assert status is None and reason and body is None


def test_outbox_holds_what_the_receipts_say(spark):
    folder = run_folder(spark, "test")
    bodies = spark.createDataFrame([('{"a": 1}',), ('{"b": "é\\n"}',)], "body string")
    for _ in range(2):
        receipts = delivery.deliver(bodies, f"{folder}/outbox", f"{folder}/receipts", mode="overwrite").collect()
    stored = {r.event_key: r.body for r in spark.read.json(f"{folder}/outbox/*").collect()}
    assert {r.event_key for r in receipts} == set(stored) and len(receipts) == 2
    assert set(stored.values()) == {r.body for r in bodies.collect()}


def test_purge_leaves_tables_to_query(spark, odd_dir):
    split = jobs.purge_conditions(spark, odd_dir)
    assert spark.table("carelake.cleaned_conditions").count() == split.where("kept").count() > 0
    assert spark.table("carelake.purged_conditions").count() == split.where("not kept").count() > 0


def test_key_matches_are_counted_per_row(spark):
    rows = spark.createDataFrame([("k",)] * 3 + [("K ",)] * 2 + [("x",), (None,), (None,)], "r string")
    got = integrity.key_match_counts(rows, "r", spark.createDataFrame([("k",), ("k",)], "Id string")).first()
    assert (got.exact, got.folded, got.unmatched, got.nulls) == (3, 2, 1, 2)


def test_risk_features_know_nothing_of_later_conditions(spark):
    stays = spark.createDataFrame([("p", datetime(2024, 3, 1, 9)), ("p", datetime(2024, 5, 1))], "PatientId string, AdmissionDate timestamp_ntz")
    known = [("P ", date(2024, 3, 1), "Diabetes"), ("p", date(2024, 4, 1), "Asthma"), ("p", date(2024, 6, 1), "Hypertension")]
    conditions = spark.createDataFrame(known, "PATIENT string, START date, DESCRIPTION string")
    got = {r._day: r for r in risk_model.conditions_known(stays, conditions).collect()}
    march, may = got[date(2024, 3, 1)], got[date(2024, 5, 1)]
    assert (march.condition_rows, march.Has_Diabetes, march.Has_Asthma) == (1, 1, 0)
    assert (may.condition_rows, may.Has_Asthma, may.Has_Hypertension) == (2, 1, 0)
