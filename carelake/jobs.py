"""Jobs: each named analysis run over the tables stored in one folder.

Every function takes a session and the folder holding the tables as
``<name>.parquet`` and returns the analysis as a DataFrame.  Jobs that must
write (quarantine tables, published copies, stream outputs) write under the
session's shared work folder (``spark.checkpoint.dir``).

``REPORT_CLOCK`` is the reporting clock of the extract: the clock-dependent
analyses are evaluated at it unless another ``as_of`` is given.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from carelake import store
from carelake.operators import integrity, merge
from carelake.plans import alerting, briefing_writer, cohorts, delivery, follow_up, identity, ingest, intake, operations, risk_model, views
from carelake.session import run_folder
from carelake.sources import alerts, landing
from carelake.sources.tables import ALL_INPUT_TABLES, RECORD_TABLES, Tables
from carelake.streaming import alert_feed, encounter_feed, missed_alerts
from carelake.streaming.feeds import read_batches, table_stream

# Reporting clock of the records extract (zone-free wall-clock time).
REPORT_CLOCK = "2024-06-30 12:00:00"
# The clock of the alert list after new exports have been taken in.
INTAKE_CLOCK = "2025-01-06 12:00:00"
# The clock one day earlier, for the day-over-day alert comparison.
PREVIOUS_CLOCK = "2024-06-29 12:00:00"


def readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-day readmission flag of every inpatient stay."""
    return cohorts.readmissions(Tables(spark, data_dir).encounters)


def risk_stratification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnosis flags and comorbidity segment per patient."""
    t = Tables(spark, data_dir)
    return cohorts.risk_stratification(t.conditions, t.encounters)


def high_risk_alerts(
    spark: SparkSession, data_dir: str, as_of: str | None = REPORT_CLOCK, recent: DataFrame | None = None
) -> DataFrame:
    """The live alert list, counting condition/encounter pairs as the record system does."""
    t = Tables(spark, data_dir)
    return cohorts.high_risk_alerts(t.patients, t.conditions, t.encounters, as_of=as_of, recent=recent)


def high_risk_alerts_true_count(spark: SparkSession, data_dir: str, as_of: str | None = REPORT_CLOCK) -> DataFrame:
    """The alert list with the recent count corrected to encounters."""
    t = Tables(spark, data_dir)
    return cohorts.high_risk_alerts(t.patients, t.conditions, t.encounters, as_of=as_of, count="encounters")


def readmission_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.readmission_rate_trend(readmissions(spark, data_dir))


def risk_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.risk_segment_counts(risk_stratification(spark, data_dir))


def alert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert-list entries and exits between the previous day and the reporting clock."""
    before = high_risk_alerts(spark, data_dir, as_of=PREVIOUS_CLOCK)
    after = high_risk_alerts(spark, data_dir, as_of=REPORT_CLOCK)
    return cohorts.alert_changes(before, after)


def readmission_by_risk_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.readmission_by_risk_segment(readmissions(spark, data_dir), risk_stratification(spark, data_dir))


def readmission_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.readmission_chains(readmissions(spark, data_dir))


def latest_encounter(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.latest_encounter(Tables(spark, data_dir).encounters)


def patient_age(spark: SparkSession, data_dir: str, as_of: str | None = REPORT_CLOCK) -> DataFrame:
    return cohorts.patient_age(Tables(spark, data_dir).patients, as_of=as_of)


def inpatient_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.inpatient_stays(Tables(spark, data_dir).encounters)


def recent_encounters(spark: SparkSession, data_dir: str, as_of: str | None = REPORT_CLOCK) -> DataFrame:
    return cohorts.recent_encounters(Tables(spark, data_dir).encounters, as_of=as_of)


# ----------------------------------------------------------------- follow-up

def missed_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discharged inpatients to call: their planned visit never took place."""
    t = Tables(spark, data_dir)
    return follow_up.missed_followups(t.discharges, t.encounters, REPORT_CLOCK[:10])


def medication_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drugs continued, stopped and started over each inpatient stay."""
    t = Tables(spark, data_dir)
    return follow_up.medication_reconciliation(t.encounters, t.medications)


def episode_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of each hospital episode, with readmissions and aftercare."""
    t = Tables(spark, data_dir)
    return follow_up.episode_costs(t.encounters, t.medications)


def undiagnosed_hypertension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients with repeated high readings and no such diagnosis, for a clinician to check."""
    t = Tables(spark, data_dir)
    return follow_up.undiagnosed_hypertension(t.vital_signs, t.conditions, t.encounters)


def facility_readmission_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each organization's readmissions against those expected from its patients."""
    t = Tables(spark, data_dir)
    return follow_up.facility_readmission_ratio(t.encounters, t.patients, t.conditions)


def research_release(spark: SparkSession, data_dir: str, secret: str = "release-1") -> DataFrame:
    """De-identified encounters; give each release a ``secret`` of its own and keep it."""
    t = Tables(spark, data_dir)
    return follow_up.research_release(t.encounters, t.patients, secret)


# ---------------------------------------------------------------- operations

def length_of_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.length_of_stay(Tables(spark, data_dir).encounters)


def los_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.los_by_class(length_of_stay(spark, data_dir))


def patient_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.patient_volume(Tables(spark, data_dir).encounters)


def approx_patient_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.patient_volume(Tables(spark, data_dir).encounters, approximate=True)


def los_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.los_trend(operations.los_with_start(Tables(spark, data_dir).encounters))


def seasonal_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.seasonal_capacity(Tables(spark, data_dir).encounters)


def daily_census(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.daily_census(Tables(spark, data_dir).encounters)


def calendar_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return operations.calendar_over([t.encounters, t.conditions, t.medications])


def encounters_with_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.encounters_with_calendar(Tables(spark, data_dir).encounters)


# First and last month of the activity axis: the records' covered years.
SERIES_FIRST_MONTH = "2014-01-01"
SERIES_LAST_MONTH = "2024-12-01"


def cross_source_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly encounters, kept conditions and kept medications on one axis."""
    t = Tables(spark, data_dir)
    axis = operations.month_axis(spark, SERIES_FIRST_MONTH, SERIES_LAST_MONTH)
    from carelake.operators.versions import current_encounters
    from carelake.operators.integrity import kept_rows
    sources = {
        "encounters": current_encounters(t.encounters, "START"),
        "conditions": kept_rows(t.conditions, t.encounters),
        "medications": kept_rows(t.medications, t.encounters),
    }
    return operations.activity_series(axis, sources)


def approx_los_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.los_quantiles(length_of_stay(spark, data_dir))


# ------------------------------------------------------------------- alerts

def event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed events of the valid alert bodies; invalid bodies go to a quarantine table."""
    valid, _ = alerts.ingest_events(Tables(spark, data_dir).alert_events, run_folder(spark, "event_ingest"))
    return valid


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.valid_events(Tables(spark, data_dir).alert_events)


def event_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerting.flatten_events(_events(spark, data_dir))


def vitals_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerting.validate_vitals(_events(spark, data_dir)).select("event_offset", "systolic_bp", "diastolic_bp", "status")


def _triaged(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerting.triage(alerting.validate_vitals(_events(spark, data_dir)))


def event_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    return _triaged(spark, data_dir).select(
        "event_offset", "patient_id", "encounter_id", "alert_reason", "review_required", "status"
    )


def care_briefings(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerting.care_briefings(_triaged(spark, data_dir))


def briefing_writer_of(spark: SparkSession) -> tuple[briefing_writer.Writer | None, str | None]:
    """The model writer named by the session, or (None, None) when none is set.

    ``spark.carelake.briefing.url`` is an OpenAI-compatible chat-completions
    endpoint, ``spark.carelake.briefing.model`` the model to ask and
    ``spark.carelake.briefing.keyEnv`` the environment variable holding its key.
    """
    url = spark.conf.get("spark.carelake.briefing.url", None)
    if not url:
        return None, None
    model = spark.conf.get("spark.carelake.briefing.model", None) or "default"
    key_env = spark.conf.get("spark.carelake.briefing.keyEnv", None)
    key = os.environ.get(key_env) if key_env else None
    return briefing_writer.chat_writer(url, model, api_key=key), model


def care_briefings_generated(spark: SparkSession, data_dir: str, writer: briefing_writer.Writer | None = None,
                             model: str | None = None) -> DataFrame:
    """A model-written three-bullet briefing per triaged event, the template where the model fails.

    Without a ``writer`` the one named by the session is used; with none set,
    every row falls back to the template and says so.  Replies are stored
    under the work folder, so the model is asked once per distinct prompt.
    """
    if writer is None:
        writer, model = briefing_writer_of(spark)
    return briefing_writer.generated_briefings(
        _triaged(spark, data_dir), writer, run_folder(spark, "briefing_replies"), model=model
    )


def route_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed briefings, stored partitioned by channel under the work folder and read back.

    Reading the stored copy keeps later actions from recomputing the parse,
    triage and routing.
    """
    routed = alerting.route(care_briefings(spark, data_dir), Tables(spark, data_dir).care_routes)
    folder = run_folder(spark, "briefings_by_channel")
    routed.write.partitionBy("channel").parquet(folder)
    return spark.read.schema(routed.schema).parquet(folder).select(*routed.columns)


def dx_description_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerting.dx_description_check(_events(spark, data_dir), Tables(spark, data_dir).dx_codes)


def latest_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerting.latest_vitals(Tables(spark, data_dir).vital_signs)


def alert_payloads(spark: SparkSession, data_dir: str, as_of: str = REPORT_CLOCK) -> DataFrame:
    """The alert event of every patient on the alert list.

    All of them were seen recently, so their latest encounter is a recent one.
    """
    t = Tables(spark, data_dir)
    recent = store.keep(cohorts.recent_current_encounters(t.encounters, as_of), "alerts")
    return alerting.alert_payloads(
        high_risk_alerts(spark, data_dir, as_of=as_of, recent=recent),
        t.patients,
        cohorts.latest_encounter(recent),
        alerting.latest_vitals(t.vital_signs),
        as_of,
    )


def alert_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerting.alert_json(alert_payloads(spark, data_dir))


def event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerting.event_dedup(Tables(spark, data_dir).alert_events)


def delivery_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return delivery.delivery_outcomes(t.delivery_log, t.alert_events)


def delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.delivery_summary(spark, delivery_outcomes(spark, data_dir))


# ------------------------------------------------------------------ landing

def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.csv_scan(Tables(spark, data_dir).csv_landing)


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.header_check(Tables(spark, data_dir).csv_landing)


def type_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.type_check(Tables(spark, data_dir).csv_landing)


def _load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Typed rows of one table's landing files; rejected lines become the table ``carelake.rejected_<table>``."""
    lines = Tables(spark, data_dir).csv_landing
    store.publish(spark, landing.type_check(lines, table), f"rejected_{table}")
    return landing.load(lines, table)


def load_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir, "patients")


def load_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir, "encounters")


def load_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir, "conditions")


def load_medications(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir, "medications")


def landing_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.load_report(Tables(spark, data_dir).csv_landing)


def _merge(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Upsert accepted landing rows into ``table``; the merged table is stored and read back."""
    t = Tables(spark, data_dir)
    merged = merge.upsert(getattr(t, table), landing.load(t.csv_landing, table))
    return store.write_version(spark, merged, f"merged_{table}")


def merge_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    return _merge(spark, data_dir, "encounters")


def merge_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return _merge(spark, data_dir, "patients")


# ---------------------------------------------------------------- integrity

def pk_check_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.primary_key_violations(Tables(spark, data_dir).patients)


def pk_check_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.primary_key_violations(Tables(spark, data_dir).encounters)


def _purge(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Every row with ``kept``; they also become the tables ``carelake.cleaned_<table>`` and ``carelake.purged_<table>``."""
    t = Tables(spark, data_dir)
    split = integrity.purge_split(getattr(t, table), t.encounters)
    folder = run_folder(spark, f"purge_{table}")
    split.write.partitionBy("kept").parquet(folder)
    stored = spark.read.parquet(folder)
    for name, kept in (("cleaned", True), ("purged", False)):
        store.publish(spark, stored.where(F.col("kept").cast("boolean") == kept).drop("kept"), f"{name}_{table}")
    return stored.select(*getattr(t, table).columns, F.col("kept").cast("boolean").alias("kept"))


def purge_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _purge(spark, data_dir, "conditions")


def purge_medications(spark: SparkSession, data_dir: str) -> DataFrame:
    return _purge(spark, data_dir, "medications")


def fk_encounter_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return integrity.orphan_rows(t.encounters, t.patients, "PATIENT").select("Id", "PATIENT")


def _fk(child: DataFrame, parent: DataFrame, ref: str) -> DataFrame:
    return integrity.orphan_rows(child, parent, ref).select("PATIENT", "ENCOUNTER", "CODE", "START")


def fk_condition_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return _fk(integrity.kept_rows(t.conditions, t.encounters), t.patients, "PATIENT")


def fk_condition_encounter(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return _fk(t.conditions, t.encounters, "ENCOUNTER")


def fk_medication_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return _fk(integrity.kept_rows(t.medications, t.encounters), t.patients, "PATIENT")


def fk_medication_encounter(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return _fk(t.medications, t.encounters, "ENCOUNTER")


def stay_time_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.stay_time_issues(Tables(spark, data_dir).encounters)


# Reference columns and the key they point at: (table, column, parent table).
REFERENCES = (
    ("encounters", "PATIENT", "patients"),
    ("conditions", "PATIENT", "patients"),
    ("conditions", "ENCOUNTER", "encounters"),
    ("medications", "PATIENT", "patients"),
    ("medications", "ENCOUNTER", "encounters"),
    ("vital_signs", "ENCOUNTER", "encounters"),
    ("vital_signs", "PATIENT", "patients"),
)


def key_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each reference column meets its key: exact, only after folding, unmatched or NULL."""
    t = Tables(spark, data_dir)
    out = None
    for table, column, parent in REFERENCES:
        counts = integrity.key_match_counts(getattr(t, table), column, getattr(t, parent))
        row = counts.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                            "exact", "folded", "unmatched", "nulls")
        out = row if out is None else out.unionByName(row)
    return out


def duplicate_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    out = None
    for table in ("conditions", "medications", "vital_signs"):
        row = integrity.duplicate_stats(getattr(t, table)).select(F.lit(table).alias("table_name"), "*")
        out = row if out is None else out.unionByName(row)
    return out


def cross_patient_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return integrity.cross_patient_mismatch(t.conditions, t.medications, t.encounters)


def patient_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.identity_groups(Tables(spark, data_dir).patients)


# ------------------------------------------------------------------- ingest

def ehr_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ingest.ingest(spark, t.patients, t.encounters, t.conditions, t.medications)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ingest.full_refresh(spark, {name: getattr(t, name) for name in ALL_INPUT_TABLES})


def export_to_alerts(spark: SparkSession, data_dir: str, state: str | None = None, as_of: str | None = INTAKE_CLOCK) -> DataFrame:
    """Take the landing lines into the records under ``state`` and return the alert list over them.

    A new folder starts from the stored tables; a later run with the same folder
    takes in only lines that are new.
    """
    t = Tables(spark, data_dir)
    stored = intake.take_in(spark, t.csv_landing, _state(spark, "records", state), {name: getattr(t, name) for name in RECORD_TABLES})
    return cohorts.high_risk_alerts(*[stored.table(name) for name in ("patients", "conditions", "encounters")], as_of=as_of)


# ---------------------------------------------------------------- streaming
#
# Each stream job reads its input table as a stream, processes everything
# available, stops, and returns its stored result.  ``state`` names the job's
# folder (outputs and checkpoint); a rerun with the same folder resumes from
# the checkpoint instead of starting over.  By default a fresh folder under
# the shared work folder is used.

def _state(spark: SparkSession, purpose: str, state: str | None) -> str:
    return state or run_folder(spark, purpose)


def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def event_stream_ingest(spark: SparkSession, data_dir: str, state: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Typed events ingested from the alert feed stream (invalid bodies to ``<state>/quarantine``)."""
    folder = _state(spark, "event_stream", state)
    out = alert_feed.IngestOutputs(f"{folder}/events", f"{folder}/quarantine", f"{folder}/checkpoint")
    alert_feed.ingest_events(table_stream(spark, _table_path(data_dir, "alert_events"), max_files), out)
    return alert_feed.stored_events(spark, out.events)


def streaming_briefings(spark: SparkSession, data_dir: str, state: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Routed care briefings produced from the alert feed stream, stored per channel."""
    folder = _state(spark, "briefing_stream", state)
    routes = Tables(spark, data_dir).care_routes
    alert_feed.stream_briefings(table_stream(spark, _table_path(data_dir, "alert_events"), max_files), routes,
                                f"{folder}/briefings", f"{folder}/checkpoint")
    return alert_feed.stored_briefings(spark, f"{folder}/briefings")


def streaming_delivery(spark: SparkSession, data_dir: str, url: str | None = None, state: str | None = None,
                       max_files: int | None = None) -> DataFrame:
    """Receipts of posting each routed briefing from the alert feed stream to ``url``.

    Without ``url`` the briefings are dropped into an outbox folder under the
    job's folder, which a collector picks up.
    """
    folder = _state(spark, "delivery_stream", state)
    target = url or f"{folder}/outbox"
    routes = Tables(spark, data_dir).care_routes
    alert_feed.stream_deliveries(table_stream(spark, _table_path(data_dir, "alert_events"), max_files), routes,
                                 target, f"{folder}/receipts", f"{folder}/checkpoint")
    return read_batches(spark, f"{folder}/receipts").drop("commit")


def streaming_alerts(spark: SparkSession, data_dir: str, state: str | None = None,
                     max_files: int | None = None, as_of: str | None = REPORT_CLOCK) -> DataFrame:
    """The high-risk alert list kept current while encounters stream in; the list after the last batch."""
    folder = _state(spark, "alert_stream", state)
    t = Tables(spark, data_dir)
    encounter_feed.alert_list_updates(
        table_stream(spark, _table_path(data_dir, "encounters"), max_files), t.patients, t.conditions,
        f"{folder}/state", f"{folder}/checkpoint", as_of=as_of,
    )
    return encounter_feed.latest_list(spark, f"{folder}/state")


def streaming_missed_alerts(spark: SparkSession, data_dir: str, state: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    """High-risk alerts that no receiver accepted within an hour, from two streams."""
    folder = _state(spark, "missed_alerts", state)
    missed_alerts.follow(*[table_stream(spark, _table_path(data_dir, name), max_files) for name in ("alert_events", "delivery_log")], folder)
    return missed_alerts.missed(spark, folder)


def streaming_utilization(spark: SparkSession, data_dir: str, state: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Per-patient encounter counts over trailing 30-day windows, closed by a 2-day watermark."""
    folder = _state(spark, "utilization_stream", state)
    encounter_feed.store_daily_counts(table_stream(spark, _table_path(data_dir, "encounters"), max_files),
                                      f"{folder}/days", f"{folder}/days-checkpoint")
    return encounter_feed.utilization_windows(spark.read.parquet(f"{folder}/days"))


def streaming_volume(spark: SparkSession, data_dir: str, state: str | None = None,
                     max_files: int | None = None) -> DataFrame:
    """Monthly encounters and exact distinct patients kept current as encounters stream in."""
    folder = _state(spark, "volume_stream", state)
    encounter_feed.volume_updates(table_stream(spark, _table_path(data_dir, "encounters"), max_files),
                                  f"{folder}/state", f"{folder}/checkpoint")
    return encounter_feed.stored_volume(spark, f"{folder}/state")


def streaming_encounter_upsert(spark: SparkSession, data_dir: str, state: str | None = None,
                               max_files: int | None = None) -> DataFrame:
    """Landing encounter lines upserted into the stored encounters batch by batch."""
    folder, encounters = _state(spark, "upsert_stream", state), Tables(spark, data_dir).encounters
    encounter_feed.encounter_upserts(
        table_stream(spark, _table_path(data_dir, "csv_landing"), max_files), encounters, f"{folder}/state", f"{folder}/checkpoint"
    )
    return encounter_feed.upserted_encounters(encounters, f"{folder}/state")


# ------------------------------------------------------------ risk model

def readmission_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission risk score of every inpatient stay, from a model learned on past stays."""
    t = Tables(spark, data_dir)
    scores, _, _ = risk_model.readmission_risk(
        readmissions(spark, data_dir), t.patients, t.conditions
    )
    return scores


# ------------------------------------------------------------ views and delivery

def register_views(spark: SparkSession, data_dir: str, as_of: str | None = REPORT_CLOCK) -> DataFrame:
    """Create or replace the three analysis views over the stored tables; one row per view with its row count.

    With ``as_of=None`` the alert view reads the clock each time it is queried.
    """
    names = ("patients", "encounters", "conditions")
    views.register(spark, {name: f"parquet.`{_table_path(data_dir, name)}`" for name in names}, as_of)
    counts = [f"SELECT '{name}' AS view_name, count(*) AS rows FROM {name}" for name in views.VIEWS]
    return spark.sql(" UNION ALL ".join(counts))


def webhook_sink(spark: SparkSession, data_dir: str, url: str | None = None, state: str | None = None) -> DataFrame:
    """Post each alert body to ``url`` and return one stored receipt per attempt.

    Without ``url`` the bodies are dropped into an outbox folder under the
    job's folder, which a collector picks up.  Run again with the same ``state``
    folder, it posts only bodies that have no receipt there.
    """
    folder = _state(spark, "webhook", state)
    bodies = f"{folder}/bodies/run={time.time_ns()}"
    alert_json(spark, data_dir).write.parquet(bodies)
    return delivery.deliver_unsent(spark.read.parquet(bodies), url or f"{folder}/outbox", f"{folder}/receipts")


def alert_delivery(spark: SparkSession, data_dir: str, url: str | None = None, state: str | None = None) -> DataFrame:
    """The whole alert job: list, payloads, JSON bodies, posts and receipts; one row per attempt with its patient and outcome."""
    folder = _state(spark, "alert_delivery", state)
    receipts = webhook_sink(spark, data_dir, url=url, state=folder)
    bodies = spark.read.parquet(f"{folder}/bodies").select("PatientID", "event_key").distinct()
    return receipts.join(bodies, "event_key", "left").select(
        "PatientID", "event_key", "status_code", "reason", delivery.outcome_of().alias("outcome"),
    )
