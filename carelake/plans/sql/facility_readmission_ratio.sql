-- Readmissions of each organization against those expected from age band and risk segment.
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
),
current_patients AS (
    SELECT * EXCLUDE (version_rank) FROM (
        SELECT *, lower(rtrim(Id, ' ')) AS patient_key,
               row_number() OVER (PARTITION BY lower(rtrim(Id, ' '))
                                  ORDER BY INCOME DESC NULLS LAST, ADDRESS DESC NULLS LAST,
                                           -- remaining ties: the greatest row in column order
                                           Id DESC NULLS LAST, BIRTHDATE DESC NULLS LAST, DEATHDATE DESC NULLS LAST,
                                           SSN DESC NULLS LAST, DRIVERS DESC NULLS LAST, PASSPORT DESC NULLS LAST,
                                           PREFIX DESC NULLS LAST, FIRST DESC NULLS LAST, MIDDLE DESC NULLS LAST,
                                           LAST DESC NULLS LAST, SUFFIX DESC NULLS LAST, MAIDEN DESC NULLS LAST,
                                           MARITAL DESC NULLS LAST, RACE DESC NULLS LAST, ETHNICITY DESC NULLS LAST,
                                           GENDER DESC NULLS LAST, BIRTHPLACE DESC NULLS LAST, ADDRESS DESC NULLS LAST,
                                           CITY DESC NULLS LAST, STATE DESC NULLS LAST, COUNTY DESC NULLS LAST,
                                           FIPS DESC NULLS LAST, ZIP DESC NULLS LAST, LAT DESC NULLS LAST,
                                           LON DESC NULLS LAST, HEALTHCARE_EXPENSES DESC NULLS LAST,
                                           HEALTHCARE_COVERAGE DESC NULLS LAST, INCOME DESC NULLS LAST) AS version_rank
        FROM patients)
    WHERE version_rank = 1
),
grouped AS (
    SELECT lower(rtrim(e.ORGANIZATION, ' ')) AS ORGANIZATION, coalesce(s.Clinical_Risk_Segment, 'No Recorded Conditions') AS segment,
           CASE WHEN year(r.AdmissionDate) - year(p.BIRTHDATE) < 18 THEN 'young' WHEN year(r.AdmissionDate) - year(p.BIRTHDATE) < 65 THEN 'middle'
                WHEN p.BIRTHDATE IS NOT NULL THEN 'old' ELSE 'unknown' END AS band,
           CASE WHEN r.Is_30_Day_Readmission = 'yes' THEN 1 ELSE 0 END AS again
    FROM readmissions r JOIN current_encounters e ON e.encounter_key = r.CurrentEncounterId
    LEFT JOIN segmented s ON s.PatientId = r.PatientId LEFT JOIN current_patients p ON p.patient_key = r.PatientId
),
rated AS (SELECT *, avg(again) OVER (PARTITION BY segment, band) AS rate FROM grouped)
SELECT ORGANIZATION, count(*) AS stays, CAST(sum(again) AS BIGINT) AS readmitted, sum(rate) AS expected,
       CASE WHEN sum(rate) <> 0 THEN sum(again) / sum(rate) END AS ratio
FROM rated GROUP BY ORGANIZATION
