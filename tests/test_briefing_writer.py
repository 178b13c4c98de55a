"""Model-written briefings: the reply check, the fallback to the template and whole results."""

from __future__ import annotations

from pyspark.sql import functions as F

from carelake import jobs
from carelake.plans.briefing_writer import three_bullets


def test_reply_check(spark):
    # Replies made up for the test: valid, re-marked, too short, too long, prose and missing.
    cases = [
        ("- a\n- b\n- c", "- a\n- b\n- c"),
        ("* a\r\n\n  2) b  \n• c\n", "- a\n- b\n- c"),
        ("1. a\n2. b\n3. c", "- a\n- b\n- c"),
        ("- a\n- b", None),
        ("- a\n- b\n- c\n- d", None),
        ("Here is the briefing:\n- a\n- b", None),
        ("- a\nb\n- c", None),
        ("-a\n- b\n- c", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(i, r) for i, (r, _) in enumerate(cases)], "i int, reply string")
    got = {r["i"]: r["out"] for r in df.select("i", three_bullets(F.col("reply")).alias("out")).collect()}
    assert got == {i: want for i, (_, want) in enumerate(cases)}


def test_model_replies_and_fallback(spark, odd_dir):
    def writer(system, prompt):
        # A stand-in for a language model, made up for the test: it answers by the alert reason.
        import json

        facts = json.loads(prompt)
        if facts["alert_reason"] == "both":
            return f"* patient {facts['patient_id']}\n* encounter {facts.get('encounter_id')}\n* review required"
        if facts["alert_reason"] == "comorbidity":
            return "The patient should be seen soon."
        raise ValueError("model unavailable")

    out = jobs.care_briefings_generated(spark, odd_dir, writer=writer, model="stand-in").toPandas()
    triaged = jobs._triaged(spark, odd_dir).select(
        "event_offset", "alert_reason", "patient_id", "encounter_id"
    ).toPandas()
    template = jobs.care_briefings(spark, odd_dir).toPandas().set_index("event_offset")["briefing"]

    assert len(out) == len(triaged)
    assert sorted(out["event_offset"]) == sorted(triaged["event_offset"])
    assert set(triaged["alert_reason"]) >= {"both", "comorbidity"}
    facts = triaged.set_index("event_offset")
    for row in out.itertuples():
        reason = facts.loc[row.event_offset, "alert_reason"]
        assert row.alert_reason == reason
        if reason == "both":
            f = facts.loc[row.event_offset]
            assert row.source == "model" and row.model == "stand-in" and row.model_error is None
            assert row.briefing == f"- patient {f.patient_id}\n- encounter {f.encounter_id}\n- review required"
        else:
            assert row.source == "template" and row.model is None
            assert row.briefing == template.loc[row.event_offset]
            want = "reply is not three bullet lines" if reason == "comorbidity" else "ValueError: model unavailable"
            assert row.model_error == want


def test_without_a_model_every_row_is_the_template(spark, small_dir):
    out = jobs.care_briefings_generated(spark, small_dir)
    base = jobs.care_briefings(spark, small_dir)
    assert out.where(F.col("source") != "template").count() == 0
    a = out.select("event_offset", "alert_reason", "briefing")
    assert a.count() == base.count()
    assert a.exceptAll(base).count() == 0 and base.exceptAll(a).count() == 0
