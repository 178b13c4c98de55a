"""The three named analyses as SQL views and table functions.

The views hold SQL text over the stored tables, so each query of a view reads
what the tables hold at that moment.  In a database they are there for every
session; after ``USE`` of it, ``high_risk_alerts_at(clock)`` gives the alert list
at any time.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

#: One row per encounter: the latest STOP, then the highest cost, then the latest START.
CURRENT = """
    SELECT lower(rtrim(Id)) AS Id, max(struct(STOP, TOTAL_CLAIM_COST, START, lower(rtrim(PATIENT)) AS PATIENT, ENCOUNTERCLASS)) AS v
    FROM {encounters} GROUP BY lower(rtrim(Id))"""

#: The next stay is looked for within the month, and then at the beginning of the patient's next month with a stay,
#: so that a patient with very many stays is spread over several tasks.
READMISSIONS = f"""
WITH latest AS ({CURRENT}),
stays AS (
    SELECT Id, v.PATIENT, v.START, v.STOP, v.ENCOUNTERCLASS, trunc(v.START, 'MONTH') AS month FROM latest
    WHERE lower(rtrim(v.ENCOUNTERCLASS)) = 'inpatient'
),
followed AS (
    SELECT *, lead(struct(START, Id, ENCOUNTERCLASS)) OVER (PARTITION BY PATIENT, month ORDER BY START, Id) AS next FROM stays
),
months AS (SELECT PATIENT, month, min(struct(START, Id, ENCOUNTERCLASS)) AS first FROM stays GROUP BY PATIENT, month),
later AS (SELECT PATIENT, month, lead(first) OVER (PARTITION BY PATIENT ORDER BY month) AS next FROM months),
pairs AS (
    SELECT f.*, coalesce(f.next, l.next) AS n FROM followed f JOIN later l ON f.PATIENT <=> l.PATIENT AND f.month <=> l.month
)
SELECT Id AS CurrentEncounterId, PATIENT AS PatientId, START AS AdmissionDate, STOP AS DischargeDate,
       n.START AS NextAdmissionDate, n.ENCOUNTERCLASS AS NextClass,
       CASE WHEN datediff(n.START, STOP) <= 30 THEN 'yes' ELSE 'no' END AS Is_30_Day_Readmission
FROM pairs"""

RISK_STRATIFICATION = """
WITH flags AS (
    SELECT lower(rtrim(PATIENT)) AS PatientId,
           max(CASE WHEN lower(DESCRIPTION) LIKE '%diabetes%' THEN 1 ELSE 0 END) AS Has_Diabetes,
           max(CASE WHEN lower(DESCRIPTION) LIKE '%hypertension%' THEN 1 ELSE 0 END) AS Has_Hypertension,
           max(CASE WHEN lower(DESCRIPTION) LIKE '%asthma%' THEN 1 ELSE 0 END) AS Has_Asthma
    FROM {conditions} WHERE lower(rtrim(ENCOUNTER)) IN (SELECT lower(rtrim(Id)) FROM {encounters})
    GROUP BY lower(rtrim(PATIENT))
)
SELECT *, CASE WHEN Has_Diabetes = 1 AND Has_Hypertension = 1
               THEN 'High-Risk Comorbidity Cohort' ELSE 'Standard Care Cohort' END AS Clinical_Risk_Segment
FROM flags"""

HIGH_RISK_ALERTS = f"""
WITH people AS (
    SELECT lower(rtrim(Id)) AS Id, max(struct(INCOME, ADDRESS, BIRTHDATE, FIRST, LAST)) AS v FROM {{patients}} GROUP BY lower(rtrim(Id))
),
diagnoses AS (
    SELECT lower(rtrim(PATIENT)) AS Id, count(*) AS n,
           max(CASE WHEN rtrim(CODE) = '44054006' THEN 1 ELSE 0 END) AS HasDiabetes,
           max(CASE WHEN rtrim(CODE) = '38341003' THEN 1 ELSE 0 END) AS HasHypertension
    FROM {{conditions}} WHERE lower(rtrim(ENCOUNTER)) IN (SELECT lower(rtrim(Id)) FROM {{encounters}})
    GROUP BY lower(rtrim(PATIENT))
),
latest AS ({CURRENT}),
visits AS (
    SELECT v.PATIENT AS Id, count(*) AS n FROM latest WHERE v.START >= {{clock}} - INTERVAL 30 DAYS GROUP BY v.PATIENT
)
SELECT p.Id AS PatientID, p.v.FIRST || ' ' || p.v.LAST AS PatientName, year({{clock}}) - year(p.v.BIRTHDATE) AS CurrentAge,
       HasDiabetes, HasHypertension, d.n * e.n AS Total30DayEncounters
FROM people p JOIN diagnoses d ON d.Id = p.Id JOIN visits e ON e.Id = p.Id
WHERE HasDiabetes = 1 AND HasHypertension = 1 OR d.n * e.n >= 3"""

VIEWS = {"readmissions": READMISSIONS, "risk_stratification": RISK_STRATIFICATION, "high_risk_alerts": HIGH_RISK_ALERTS}

ALERT_COLUMNS = "PatientID STRING, PatientName STRING, CurrentAge INT, HasDiabetes INT, HasHypertension INT, Total30DayEncounters BIGINT"


def register(spark: SparkSession, tables: dict[str, str], as_of: str | None = None, database: str | None = None) -> None:
    """Create or replace the views over ``tables``: SQL names of ``patients``, ``encounters`` and ``conditions``.

    Without ``as_of`` the alert view reads the clock whenever it is queried.
    Without ``database`` the views belong to this session.
    """
    clock = f"TIMESTAMP_NTZ '{as_of}'" if as_of else "localtimestamp()"
    for name, text in VIEWS.items():
        view = f"VIEW `{database}`.`{name}`" if database else f"TEMPORARY VIEW {name}"
        spark.sql(f"CREATE OR REPLACE {view} AS {text.format(**tables, clock=clock)}")
    if database:
        body = HIGH_RISK_ALERTS.format(**tables, clock="high_risk_alerts_at.clock")
        spark.sql(f"CREATE OR REPLACE FUNCTION `{database}`.high_risk_alerts_at(clock TIMESTAMP_NTZ) RETURNS TABLE({ALERT_COLUMNS}) RETURN {body}")
