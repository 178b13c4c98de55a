-- Readmission share of inpatient stays per comorbidity segment.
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
known_encounters AS (SELECT DISTINCT lower(rtrim(Id, ' ')) AS encounter_key FROM encounters),
risk_stratification AS (
    SELECT lower(rtrim(c.PATIENT, ' ')) AS PatientId,
           max(CASE WHEN lower(c.DESCRIPTION) LIKE '%diabetes%' THEN 1 ELSE 0 END) AS Has_Diabetes,
           max(CASE WHEN lower(c.DESCRIPTION) LIKE '%hypertension%' THEN 1 ELSE 0 END) AS Has_Hypertension,
           max(CASE WHEN lower(c.DESCRIPTION) LIKE '%asthma%' THEN 1 ELSE 0 END) AS Has_Asthma
    FROM conditions c
    JOIN known_encounters k ON lower(rtrim(c.ENCOUNTER, ' ')) = k.encounter_key
    GROUP BY 1
),
segmented AS (
    SELECT *, CASE WHEN Has_Diabetes = 1 AND Has_Hypertension = 1
                   THEN 'High-Risk Comorbidity Cohort' ELSE 'Standard Care Cohort' END AS Clinical_Risk_Segment
    FROM risk_stratification
)
SELECT coalesce(s.Clinical_Risk_Segment, 'No Recorded Conditions') AS segment, count(*) AS stays,
       count(*) FILTER (WHERE r.Is_30_Day_Readmission = 'yes') AS readmitted,
       round(count(*) FILTER (WHERE r.Is_30_Day_Readmission = 'yes') / count(*), 4) AS rate
FROM readmissions r LEFT JOIN segmented s ON r.PatientId = s.PatientId
GROUP BY 1
