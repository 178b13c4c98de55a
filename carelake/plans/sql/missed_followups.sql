-- Stays whose planned follow-up visit, due before 2024-06-30, never took place.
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
records AS (
    SELECT lower(rtrim(ENCOUNTER, ' ')) AS encounter_id, followup_due,
           row_number() OVER (PARTITION BY lower(rtrim(ENCOUNTER, ' ')) ORDER BY recorded_at DESC, discharge_id DESC) AS n
    FROM discharges WHERE ENCOUNTER IS NOT NULL
)
SELECT d.encounter_id, r.PatientId AS patient_id, r.DischargeDate AS discharged_at, d.followup_due,
       r.Is_30_Day_Readmission = 'yes' AS readmitted
FROM readmissions r JOIN records d ON d.n = 1 AND d.encounter_id = r.CurrentEncounterId AND d.followup_due < DATE '2024-06-30'
WHERE r.PatientId IS NOT NULL AND r.DischargeDate IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM current_encounters e
    WHERE lower(rtrim(e.PATIENT, ' ')) = r.PatientId AND lower(rtrim(e.ENCOUNTERCLASS, ' ')) IN ('ambulatory', 'outpatient', 'home', 'virtual')
      AND CAST(e.START AS DATE) > CAST(r.DischargeDate AS DATE) AND CAST(e.START AS DATE) <= d.followup_due)
