"""Checks of analyses whose result SQL does not state directly: brute-force
re-derivations, round trips and held-out accuracy."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from carelake import jobs
from carelake.plans import risk_model
from carelake.sources.tables import Tables


def _patient_records(spark, data_dir):
    """One record per normalized patient Id as the analyses choose it."""
    from carelake.operators.versions import current_patients

    return current_patients(Tables(spark, data_dir).patients).select("Id", "SSN", "DRIVERS", "PASSPORT").toPandas()


def _brute_force_groups(records):
    parent = {i: i for i in records["Id"]}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for column in ("SSN", "DRIVERS", "PASSPORT"):
        seen = {}
        for pid, value in zip(records["Id"], records[column]):
            if value is None or not str(value).strip():
                continue
            token = str(value).strip().lower()
            if token in seen:
                a, b = find(pid), find(seen[token])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                seen[token] = pid
    members = {}
    for pid in parent:
        members.setdefault(find(pid), []).append(pid)
    return {pid: (min(group), len(group)) for group in members.values() for pid in group}


def test_identity_groups_match_union_find(spark, small_dir, odd_dir):
    for data_dir in (small_dir, odd_dir):
        expected = _brute_force_groups(_patient_records(spark, data_dir))
        got = {r["Id"]: (r["group_id"], r["group_size"]) for r in jobs.patient_identity_groups(spark, data_dir).collect()}
        assert got == expected


def test_risk_model_scores_every_stay_and_learns_only_from_the_past(spark, small_dir):
    t = Tables(spark, small_dir)
    stays = jobs.readmissions(spark, small_dir)
    scores, model, auc = risk_model.readmission_risk(stays, t.patients, t.conditions)
    assert scores.count() == stays.count()
    assert scores.select("CurrentEncounterId").distinct().count() == stays.count()
    assert model is not None
    bounds = scores.agg(F.min("risk_score"), F.max("risk_score")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
    train_end = scores.where("split = 'train'").agg(F.max("AdmissionDate")).first()[0]
    holdout_start = scores.where("split = 'holdout'").agg(F.min("AdmissionDate")).first()[0]
    assert train_end < holdout_start
    # The held-out stays are ranked better than chance.
    assert auc is not None and auc > 0.5


def test_views_are_queryable_and_count_their_analyses(spark, small_dir):
    first = {r["view_name"]: r["rows"] for r in jobs.register_views(spark, small_dir).collect()}
    again = {r["view_name"]: r["rows"] for r in jobs.register_views(spark, small_dir).collect()}
    assert first == again
    assert first["readmissions"] == jobs.readmissions(spark, small_dir).count()
    assert first["risk_stratification"] == jobs.risk_stratification(spark, small_dir).count()
    assert first["high_risk_alerts"] == jobs.high_risk_alerts(spark, small_dir).count()
    assert spark.sql("SELECT count(*) FROM high_risk_alerts").first()[0] == first["high_risk_alerts"]


def test_outbox_delivery_round_trips_every_body(spark, small_dir, tmp_path):
    state = str(tmp_path / "delivery")
    receipts = jobs.alert_delivery(spark, small_dir, state=state)
    bodies = jobs.alert_json(spark, small_dir)
    assert receipts.count() == bodies.count()
    assert receipts.where("outcome != 'warning' OR status_code != 201").count() == 0
    stored = {r["event_key"]: r["body"] for r in spark.read.json(os.path.join(state, "outbox", "*")).collect()}
    expected = {r["event_key"]: r["body"] for r in bodies.collect()}
    assert stored == expected
    for body in stored.values():
        json.loads(body)


def test_unreachable_receiver_gives_network_errors(spark, small_dir, tmp_path):
    # Port 9 on the loopback address is made up for the test: nothing listens there.
    receipts = jobs.alert_delivery(spark, small_dir, url="http://127.0.0.1:9/hook", state=str(tmp_path / "d"))
    assert receipts.count() == jobs.alert_json(spark, small_dir).count()
    assert receipts.where("outcome != 'network_error'").count() == 0
