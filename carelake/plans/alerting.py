"""From alert events to triage, briefings and routes, and from patients to payloads.

Events arrive as JSON bodies (see ``carelake.sources.alerts``).  The sender's
vitals status is replaced by one computed from the readings; events with
both comorbidity flags or flagged vitals are triaged, briefed in three
fixed lines and routed to stakeholder channels.  In the other direction,
every patient on the high-risk list becomes an event built from real
records and serialized with a content key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions import norm_key, prefixed_id, strip_prefix, utc_instant
from carelake.operators.versions import current_patients
from carelake.sources.alerts import LEAF_NAMES, nest_event, to_wire

# Lowest readings (mmHg) that flag the blood pressure.
SYSTOLIC_LIMIT = 135
DIASTOLIC_LIMIT = 85
UNROUTED = "unrouted"


def vitals_status(systolic: Column, diastolic: Column, sys_limit: int = SYSTOLIC_LIMIT, dia_limit: int = DIASTOLIC_LIMIT) -> Column:
    """'FLAGGED_ALERT' if either reading meets its limit, else 'MISSING' if one is NULL, else 'NORMAL'."""
    flagged = F.coalesce(systolic >= sys_limit, F.lit(False)) | F.coalesce(diastolic >= dia_limit, F.lit(False))
    return (
        F.when(flagged, F.lit("FLAGGED_ALERT"))
        .when(systolic.isNull() | diastolic.isNull(), F.lit("MISSING"))
        .otherwise(F.lit("NORMAL"))
    )


def flatten_events(events: DataFrame) -> DataFrame:
    """Parsed events with join keys to the record tables (prefixes removed, normalized)."""
    return events.select(
        "event_offset", *LEAF_NAMES,
        strip_prefix("PT-", "patient_id").alias("patient_key"),
        strip_prefix("ENC-", "encounter_id").alias("encounter_key"),
    )


def validate_vitals(events: DataFrame) -> DataFrame:
    """Events with ``status`` recomputed from the readings."""
    return events.withColumn("status", vitals_status(F.col("systolic_bp"), F.col("diastolic_bp")))


def triage(events: DataFrame) -> DataFrame:
    """High-risk events with their reason and whether a person must review them.

    ``events`` must carry the recomputed ``status``.  Returns every event
    column plus ``alert_reason`` and ``review_required``.
    """
    comorbid = F.coalesce(F.col("type_2_diabetes"), F.lit(False)) & F.coalesce(F.col("hypertension"), F.lit(False))
    vitals = F.col("status") == "FLAGGED_ALERT"
    reason = (
        F.when(comorbid & vitals, F.lit("both"))
        .when(comorbid, F.lit("comorbidity"))
        .when(vitals, F.lit("vitals"))
    )
    out = events.withColumn("alert_reason", reason).where(F.col("alert_reason").isNotNull())
    return out.withColumn("review_required", F.col("alert_reason") == "both")


def _text(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit("unknown"))


def _yes_no(c: str) -> Column:
    return F.when(F.coalesce(F.col(c), F.lit(False)), F.lit("yes")).otherwise(F.lit("no"))


def briefing_text() -> Column:
    """Three fixed lines: patient and flags; encounter and diagnosis; vitals and review."""
    line1 = F.concat(F.lit("- Patient "), _text("patient_id"), F.lit(", age "), _text("age"),
                     F.lit(": diabetes "), _yes_no("type_2_diabetes"), F.lit(", hypertension "), _yes_no("hypertension"))
    line2 = F.concat(F.lit("- Encounter "), _text("encounter_id"), F.lit(" ("), _text("encounter_type"), F.lit("): "),
                     _text("primary_dx_code"), F.lit(" "), _text("primary_dx_description"))
    review = F.when(F.col("review_required"), F.lit("required")).otherwise(F.lit("not required"))
    line3 = F.concat(F.lit("- BP "), _text("systolic_bp"), F.lit("/"), _text("diastolic_bp"), F.lit(" "),
                     _text("status"), F.lit("; review "), review)
    return F.concat_ws("\n", line1, line2, line3)


def care_briefings(triaged: DataFrame) -> DataFrame:
    return triaged.select("event_offset", "alert_reason", briefing_text().alias("briefing"))


def route(briefings: DataFrame, routes: DataFrame) -> DataFrame:
    """Each briefing once per channel its reason is routed to; 'unrouted' when none."""
    r = routes.select(F.col("alert_reason").alias("_reason"), "channel", "priority")
    j = briefings.join(r, briefings["alert_reason"] == r["_reason"], "left")
    return j.select(
        "event_offset", "alert_reason",
        F.coalesce(F.col("channel"), F.lit(UNROUTED)).alias("channel"),
        F.when(F.col("channel").isNotNull(), F.col("priority")).cast("int").alias("priority"),
        "briefing",
    )


def dx_description_check(events: DataFrame, dx_codes: DataFrame) -> DataFrame:
    """Each event's diagnosis code against the lookup: match, mismatch or unknown_code."""
    lookup = dx_codes.select(
        F.trim("code").alias("_code"),
        F.col("description").alias("lookup_description"),
        "code_system",
    )
    j = events.join(lookup, F.trim(events["primary_dx_code"]) == lookup["_code"], "left")
    same = F.lower(F.trim(F.col("primary_dx_description"))) == F.lower(F.trim(F.col("lookup_description")))
    status = (
        F.when(F.col("_code").isNull(), F.lit("unknown_code"))
        .when(F.coalesce(same, F.lit(False)), F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return j.select(
        "event_offset", "primary_dx_code", F.col("primary_dx_description").alias("sent_description"),
        "lookup_description", "code_system", status.alias("status"),
    )


def latest_vitals(vital_signs: DataFrame) -> DataFrame:
    """The latest complete reading per encounter (latest measured_at, then greatest reading_id)."""
    rows = vital_signs.where(
        F.col("ENCOUNTER").isNotNull() & F.col("systolic_bp").isNotNull() & F.col("diastolic_bp").isNotNull()
    )
    packed = F.struct("measured_at", "reading_id", "systolic_bp", "diastolic_bp").alias("_r")
    g = rows.groupBy(norm_key("ENCOUNTER").alias("encounter_id")).agg(F.max(packed).alias("_r"))
    return g.select("encounter_id", "_r.reading_id", "_r.measured_at", "_r.systolic_bp", "_r.diastolic_bp")


def alert_payloads(alerts: DataFrame, patients: DataFrame, latest: DataFrame, vitals: DataFrame, as_of: str) -> DataFrame:
    """The four-section event for every patient on the alert list, from real records.

    ``alerts`` are high-risk alert rows, ``latest`` the latest encounter per
    patient and ``vitals`` the latest reading per encounter.  Each join is
    one-to-one on a key, so no patient is repeated.
    """
    zips = current_patients(patients, "ZIP").select(F.col("Id").alias("_pid"), F.col("ZIP").alias("zip_code"))
    enc = latest.select(
        F.col("patient_id").alias("_pid"), F.col("encounter_id").alias("_eid"), "ENCOUNTERCLASS", "REASONCODE",
        "REASONDESCRIPTION",
    )
    vit = vitals.select(F.col("encounter_id").alias("_vid"), "systolic_bp", "diastolic_bp")
    j = (
        alerts.join(zips, alerts["PatientID"] == zips["_pid"], "left").drop("_pid")
        .join(enc, alerts["PatientID"] == enc["_pid"], "left")
        .join(vit, F.col("_eid") == vit["_vid"], "left")
    )
    s, d = F.col("systolic_bp"), F.col("diastolic_bp")
    return j.select(
        "PatientID",
        F.lit(None).cast("string").alias("source_pipeline"),
        utc_instant(as_of).alias("timestamp_utc"),
        F.lit(None).cast("string").alias("environment"),
        prefixed_id("PT-", "PatientID").alias("patient_id"),
        F.col("CurrentAge").cast("int").alias("age"),
        "zip_code",
        (F.col("HasDiabetes") == 1).alias("type_2_diabetes"),
        (F.col("HasHypertension") == 1).alias("hypertension"),
        prefixed_id("ENC-", "_eid").alias("encounter_id"),
        F.col("ENCOUNTERCLASS").alias("encounter_type"),
        F.col("REASONCODE").alias("primary_dx_code"),
        F.col("REASONDESCRIPTION").alias("primary_dx_description"),
        s.cast("int").alias("systolic_bp"),
        d.cast("int").alias("diastolic_bp"),
        vitals_status(s, d).alias("status"),
        F.lit(None).cast("boolean").alias("human_in_the_loop_required"),
        F.lit(None).cast("double").alias("data_normalization_accuracy"),
    )


def alert_json(payloads: DataFrame) -> DataFrame:
    """Each payload as one JSON text that keeps every field, plus its SHA-256 content key."""
    body = to_wire(nest_event(payloads))
    return payloads.select("PatientID", body.alias("body")).withColumn("event_key", F.sha2(F.col("body"), 256))


def event_dedup(alert_events: DataFrame) -> DataFrame:
    """One row per distinct body: its earliest copy, number of copies and last arrival.

    Copies are grouped by the SHA-256 of the body, so the shuffle carries a
    32-byte key per row rather than the whole text.
    """
    first = F.struct("received_at", "event_offset").alias("_first")
    g = alert_events.groupBy(F.sha2(F.col("body"), 256).alias("_k")).agg(
        F.min(first).alias("_first"), F.count(F.lit(1)).alias("copies"), F.max("received_at").alias("last_received_at")
    )
    return g.select(
        F.col("_first.event_offset").alias("event_offset"), F.col("_first.received_at").alias("received_at"),
        "copies", "last_received_at",
    )
