-- Chains of consecutive 30-day readmissions per patient: a stay starts a new chain unless
-- the previous stay was flagged as readmitted.
WITH current_encounters AS (
    SELECT * EXCLUDE (version_rank) FROM (
        SELECT *, lower(rtrim(Id, ' ')) AS encounter_key,
               row_number() OVER (PARTITION BY lower(rtrim(Id, ' '))
                                  ORDER BY STOP DESC NULLS LAST, TOTAL_CLAIM_COST DESC NULLS LAST, START DESC,
                                           -- remaining ties: the greatest row in column order
                                           Id DESC, PATIENT DESC NULLS LAST, ORGANIZATION DESC NULLS LAST,
                                           PROVIDER DESC NULLS LAST, PAYER DESC NULLS LAST, ENCOUNTERCLASS DESC NULLS LAST,
                                           CODE DESC, DESCRIPTION DESC, BASE_ENCOUNTER_COST DESC NULLS LAST,
                                           PAYER_COVERAGE DESC NULLS LAST, REASONCODE DESC NULLS LAST,
                                           REASONDESCRIPTION DESC NULLS LAST) AS version_rank
        FROM encounters)
    WHERE version_rank = 1
),
stays AS (
    SELECT encounter_key AS CurrentEncounterId, lower(rtrim(PATIENT, ' ')) AS PatientId, START, STOP, ENCOUNTERCLASS
    FROM current_encounters
    WHERE lower(rtrim(ENCOUNTERCLASS, ' ')) = 'inpatient'
),
readmissions AS (
    SELECT CurrentEncounterId, PatientId, START AS AdmissionDate, STOP AS DischargeDate,
           lead(START) OVER w AS NextAdmissionDate, lead(ENCOUNTERCLASS) OVER w AS NextClass,
           CASE WHEN date_diff('day', CAST(STOP AS DATE), CAST(lead(START) OVER w AS DATE)) <= 30
                THEN 'yes' ELSE 'no' END AS Is_30_Day_Readmission
    FROM stays
    WINDOW w AS (PARTITION BY PatientId ORDER BY START, CurrentEncounterId)
),
marked AS (
    SELECT *, CASE WHEN lag(Is_30_Day_Readmission) OVER w = 'yes' THEN 0 ELSE 1 END AS starts_chain
    FROM readmissions
    WINDOW w AS (PARTITION BY PatientId ORDER BY AdmissionDate, CurrentEncounterId)
),
numbered AS (
    SELECT *, sum(starts_chain) OVER (PARTITION BY PatientId ORDER BY AdmissionDate, CurrentEncounterId
                                      ROWS UNBOUNDED PRECEDING) AS chain
    FROM marked
)
SELECT PatientId,
       arg_min(CurrentEncounterId, (AdmissionDate, CurrentEncounterId)) AS first_encounter_id,
       min(AdmissionDate) AS first_admission,
       arg_max(CurrentEncounterId, (AdmissionDate, CurrentEncounterId)) AS last_encounter_id,
       max(AdmissionDate) AS last_admission,
       count(*) AS stays
FROM numbered
GROUP BY PatientId, chain
