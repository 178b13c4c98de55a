"""Clinical cohorts: 30-day readmissions, comorbidity risk and high-risk alerts.

These follow the record system's three analytical views and keep their
quirks on purpose:

* readmissions looks only at inpatient stays, so other visits in between
  are invisible, and the gap is counted in midnights crossed with no lower
  bound (overlapping stays count as readmissions);
* risk flags come from substrings of the diagnosis text, ignoring case, so
  'Prediabetes' sets the diabetes flag;
* the alert list joins conditions and recent encounters on the patient
  alone, so its count is condition rows times recent encounters
  (``count="pairs"``); ``count="encounters"`` gives the true count.

Every analysis keys on the patient, and one patient may hold a large share
of all rows.  Aggregates are therefore computed per patient before any join
(each side collapses map-side), and the ordered analyses use the bucketed
sequence operators instead of a whole-patient window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions import clock, day_diff, encounter_class, full_name, month_start, norm_key, round4, year_diff
from carelake.operators.integrity import kept_rows
from carelake.operators.sequence import with_count_before, with_next
from carelake.operators.versions import current_encounters, current_patients
from carelake.store import keep

# Diagnosis-text terms of the risk flags (matched as substrings, ignoring case).
RISK_TERMS = {"Has_Diabetes": "diabetes", "Has_Hypertension": "hypertension", "Has_Asthma": "asthma"}
# SNOMED codes of the alert flags: type 2 diabetes and essential hypertension.
DIABETES_CODE = "44054006"
HYPERTENSION_CODE = "38341003"

HIGH_RISK_SEGMENT = "High-Risk Comorbidity Cohort"
STANDARD_SEGMENT = "Standard Care Cohort"


def inpatient_stays(encounters: DataFrame, encounter_class_name: str = "inpatient") -> DataFrame:
    """Encounter rows of one class, matched ignoring case and trailing spaces, as read."""
    return encounters.where(encounter_class("ENCOUNTERCLASS") == encounter_class_name).select(
        "Id", "PATIENT", "START", "STOP", "ENCOUNTERCLASS"
    )


def readmissions(
    encounters: DataFrame, days: int = 30, encounter_class_name: str = "inpatient", carry: tuple[str, ...] = ()
) -> DataFrame:
    """One row per inpatient stay, flagged 'yes' when the next inpatient admission
    of the same patient starts at most ``days`` midnights after discharge.

    A last stay or a stay without discharge is 'no'.  Equal start times are
    ordered by encounter Id.  ``carry`` names encounter columns to add.
    """
    stays = current_encounters(encounters, "ENCOUNTERCLASS", *carry).where(encounter_class("ENCOUNTERCLASS") == encounter_class_name)
    stays = stays.select("Id", "PATIENT", "START", "STOP", "ENCOUNTERCLASS", *carry)
    nxt = with_next(stays, ["PATIENT"], ["START", "Id"], ["START", "ENCOUNTERCLASS"])
    flag = F.when(day_diff("STOP", "next_START") <= days, F.lit("yes")).otherwise(F.lit("no"))
    return nxt.select(
        F.col("Id").alias("CurrentEncounterId"),
        F.col("PATIENT").alias("PatientId"),
        F.col("START").alias("AdmissionDate"),
        F.col("STOP").alias("DischargeDate"),
        F.col("next_START").alias("NextAdmissionDate"),
        F.col("next_ENCOUNTERCLASS").alias("NextClass"),
        flag.alias("Is_30_Day_Readmission"),
        *carry,
    )


def kept_conditions(conditions: DataFrame, encounters: DataFrame) -> DataFrame:
    """Conditions whose encounter exists (the purge), duplicates kept, as read."""
    return kept_rows(conditions, encounters, "ENCOUNTER")


def risk_stratification(conditions: DataFrame, encounters: DataFrame, terms: dict[str, str] = RISK_TERMS) -> DataFrame:
    """Per patient, 0/1 flags for each diagnosis term and the comorbidity segment."""
    kept = kept_conditions(conditions, encounters)
    text = F.lower(F.col("DESCRIPTION"))
    flags = [
        F.max(F.when(text.contains(term), 1).otherwise(0)).alias(name) for name, term in terms.items()
    ]
    per_patient = kept.groupBy(norm_key("PATIENT").alias("PatientId")).agg(*flags)
    segment = F.when(
        (F.col("Has_Diabetes") == 1) & (F.col("Has_Hypertension") == 1), F.lit(HIGH_RISK_SEGMENT)
    ).otherwise(F.lit(STANDARD_SEGMENT))
    return per_patient.select("PatientId", *terms.keys(), segment.alias("Clinical_Risk_Segment"))


def patient_age(patients: DataFrame, as_of: str | None = None) -> DataFrame:
    """One row per patient: full name, age in year numbers and death status at ``as_of``."""
    now = clock(as_of)
    p = current_patients(patients, "PREFIX", "FIRST", "LAST", "BIRTHDATE", "DEATHDATE")
    return p.select(
        "Id",
        full_name().alias("full_name"),
        "BIRTHDATE",
        year_diff("BIRTHDATE", now).alias("age"),
        F.coalesce(F.col("DEATHDATE") <= F.to_date(now), F.lit(False)).alias("is_deceased"),
    )


def recent_encounters(encounters: DataFrame, as_of: str | None = None, days: int = 30) -> DataFrame:
    """Encounter rows starting at or after ``as_of`` minus ``days`` (time kept), later ones included."""
    cutoff = F.timestamp_add("DAY", F.lit(-days), clock(as_of))
    return encounters.where(F.col("START") >= cutoff).select(
        "Id", "PATIENT", "START", encounter_class("ENCOUNTERCLASS").alias("class")
    )


def high_risk_alerts(
    patients: DataFrame,
    conditions: DataFrame,
    encounters: DataFrame,
    as_of: str | None = None,
    days: int = 30,
    min_count: int = 3,
    count: str = "pairs",
    recent: DataFrame | None = None,
) -> DataFrame:
    """Recently seen patients with both tracked diagnosis codes or a high recent count.

    ``count="pairs"`` counts condition rows times recent encounters, as the
    record system's view does; ``count="encounters"`` counts encounters.
    Each fact is aggregated per patient first, so the joins are one-to-one.
    ``recent`` are the ``recent_current_encounters`` of the same time, if there already.
    """
    now = clock(as_of)
    if recent is None:
        recent = recent_current_encounters(encounters, as_of, days, "START")
    kept = diagnosis_counts(kept_conditions(conditions, encounters), norm_key("PATIENT"))
    visits = recent_visits(recent, now, days)
    return alert_list(alert_people(patients), kept, visits, now, min_count, count)


def recent_current_encounters(encounters: DataFrame, as_of: str | None = None, days: int = 30, *columns: str) -> DataFrame:
    """``current_encounters`` that start at or after ``as_of`` minus ``days``.

    A version that starts earlier can still replace a recent one, but is not
    returned itself.  So of the many earlier ones only that is shuffled which
    decides between versions: the end and the cost.
    """
    since = F.timestamp_add("DAY", F.lit(-days), clock(as_of))
    decisive = ("Id", "STOP", "TOTAL_CLAIM_COST")
    slim = encounters.select(*[F.col(c) if c in decisive else F.when(F.col("START") >= since, F.col(c)).alias(c) for c in encounters.columns])
    return current_encounters(slim, *columns).where(F.col("START").isNotNull())


def alert_people(patients: DataFrame) -> DataFrame:
    """``_pid`` and what the alert list shows of each patient."""
    return current_patients(patients, "FIRST", "LAST", "BIRTHDATE").select(F.col("Id").alias("_pid"), "FIRST", "LAST", "BIRTHDATE")


def diagnosis_counts(conditions: DataFrame, *keys: Column) -> DataFrame:
    """The tracked diagnoses and the number of condition rows per ``_pid``, the first key, and any further ones."""
    code = F.rtrim(F.col("CODE"))
    return conditions.where(F.col("PATIENT").isNotNull()).groupBy(keys[0].alias("_pid"), *keys[1:]).agg(
        F.max(F.when(code == DIABETES_CODE, 1).otherwise(0)).alias("HasDiabetes"),
        F.max(F.when(code == HYPERTENSION_CODE, 1).otherwise(0)).alias("HasHypertension"),
        F.count(F.lit(1)).alias("_conditions"),
    )


def recent_visits(current: DataFrame, now: Column, days: int = 30) -> DataFrame:
    """``_visits`` per ``_pid``: encounters from ``days`` before ``now`` on, later ones included."""
    recent = (F.col("START") >= F.timestamp_add("DAY", F.lit(-days), now)) & F.col("PATIENT").isNotNull()
    return current.where(recent).groupBy(F.col("PATIENT").alias("_pid")).agg(F.count(F.lit(1)).alias("_visits"))


def alert_list(
    people: DataFrame, diagnoses: DataFrame, visits: DataFrame, now: Column, min_count: int = 3, count: str = "pairs"
) -> DataFrame:
    """The alert list from what is known per patient."""
    if count not in ("pairs", "encounters"):
        raise ValueError("count must be 'pairs' or 'encounters'")
    total = F.col("_visits") * F.col("_conditions") if count == "pairs" else F.col("_visits")
    out = people.join(diagnoses, "_pid").join(visits, "_pid").select(
        F.col("_pid").alias("PatientID"),
        full_name().alias("PatientName"),
        year_diff("BIRTHDATE", now).alias("CurrentAge"),
        "HasDiabetes",
        "HasHypertension",
        total.cast("long").alias("Total30DayEncounters"),
    )
    return out.where(
        ((F.col("HasDiabetes") == 1) & (F.col("HasHypertension") == 1))
        | (F.col("Total30DayEncounters") >= min_count)
    )


def readmission_rate_trend(readmitted: DataFrame) -> DataFrame:
    """Monthly stays and the share flagged as readmissions, from ``readmissions`` rows."""
    yes = F.col("Is_30_Day_Readmission") == "yes"
    g = readmitted.groupBy(month_start("AdmissionDate").alias("period")).agg(
        F.count(F.lit(1)).alias("stays"), F.count(F.when(yes, 1)).alias("readmitted")
    )
    return g.where(F.col("period").isNotNull()).select(
        "period", "stays", "readmitted", round4(F.col("readmitted") / F.col("stays")).alias("rate")
    )


def risk_segment_counts(risk: DataFrame) -> DataFrame:
    """Patients per risk segment and flag combination, from ``risk_stratification`` rows."""
    keys = ["Clinical_Risk_Segment", "Has_Diabetes", "Has_Hypertension", "Has_Asthma"]
    return risk.groupBy(*keys).agg(F.count(F.lit(1)).alias("patients"))


NO_CONDITIONS_SEGMENT = "No Recorded Conditions"


def readmission_by_risk_segment(readmitted: DataFrame, risk: DataFrame) -> DataFrame:
    """Readmission share of inpatient stays per comorbidity segment of the patient."""
    seg = risk.select(F.col("PatientId").alias("_pid"), F.col("Clinical_Risk_Segment").alias("_seg"))
    yes = F.col("Is_30_Day_Readmission") == "yes"
    # One row per patient before the join, however many stays one patient has.
    per_patient = readmitted.groupBy("PatientId").agg(F.count(F.lit(1)).alias("_stays"), F.count(F.when(yes, 1)).alias("_yes"))
    j = per_patient.join(seg, per_patient["PatientId"] == seg["_pid"], "left")
    segment = F.coalesce(F.col("_seg"), F.lit(NO_CONDITIONS_SEGMENT))
    g = j.groupBy(segment.alias("segment")).agg(F.sum("_stays").alias("stays"), F.sum("_yes").alias("readmitted"))
    return g.select("segment", "stays", "readmitted", round4(F.col("readmitted") / F.col("stays")).alias("rate"))


def readmission_chains(readmitted: DataFrame) -> DataFrame:
    """Chains of consecutive 30-day readmissions per patient."""
    return chains(readmitted).drop("latest_time")


def chains(readmitted: DataFrame) -> DataFrame:
    """``readmission_chains`` with ``latest_time``, the latest admission or discharge of the chain.

    A stay opens a new chain unless the stay before it is flagged 'yes', so
    a stay's chain number is the count of earlier 'no' stays.
    """
    numbered = with_count_before(
        keep(readmitted, "chains"),
        ["PatientId"],
        ["AdmissionDate", "CurrentEncounterId"],
        F.col("Is_30_Day_Readmission") == "no",
        bucket=F.to_date("AdmissionDate"),
        name="_chain",
    )
    stay = F.struct(F.col("AdmissionDate").alias("a"), F.col("CurrentEncounterId").alias("e"))
    g = numbered.groupBy("PatientId", "_chain").agg(
        F.min(stay).alias("_first"), F.max(stay).alias("_last"), F.count(F.lit(1)).alias("stays"),
        F.max(F.greatest("AdmissionDate", "DischargeDate")).alias("latest_time"),
    )
    return g.select(
        "PatientId",
        F.col("_first.e").alias("first_encounter_id"),
        F.col("_first.a").alias("first_admission"),
        F.col("_last.e").alias("last_encounter_id"),
        F.col("_last.a").alias("last_admission"),
        "stays",
        "latest_time",
    )


def alert_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Patients who entered ('new') or left ('resolved') the alert list between two runs."""
    b = before.select("PatientID", F.col("Total30DayEncounters").alias("_b"))
    a = after.select("PatientID", F.col("Total30DayEncounters").alias("_a"))
    j = b.join(a, "PatientID", "full_outer")
    change = F.when(F.col("_b").isNull(), F.lit("new")).when(F.col("_a").isNull(), F.lit("resolved"))
    return j.where(F.col("_a").isNull() | F.col("_b").isNull()).select(
        "PatientID", change.alias("change"), F.coalesce("_a", "_b").alias("Total30DayEncounters")
    )


def latest_encounter(encounters: DataFrame) -> DataFrame:
    """Each patient's latest encounter (latest START, then greatest Id), future starts included."""
    cur = current_encounters(encounters).where(F.col("PATIENT").isNotNull())
    packed = F.struct("START", "Id", "ENCOUNTERCLASS", "REASONCODE", "REASONDESCRIPTION").alias("_e")
    g = cur.groupBy("PATIENT").agg(F.max(packed).alias("_e"))
    return g.select(
        F.col("PATIENT").alias("patient_id"),
        F.col("_e.Id").alias("encounter_id"),
        F.col("_e.START").alias("START"),
        F.col("_e.ENCOUNTERCLASS").alias("ENCOUNTERCLASS"),
        F.col("_e.REASONCODE").alias("REASONCODE"),
        F.col("_e.REASONDESCRIPTION").alias("REASONDESCRIPTION"),
    )
