-- Patients who entered or left the high-risk alert list between the clocks
-- 2024-06-29 12:00:00 (before) and 2024-06-30 12:00:00 (after).
WITH current_patients AS (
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
current_encounters AS (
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
kept_conditions AS (
    SELECT lower(rtrim(PATIENT, ' ')) AS patient_key, rtrim(CODE, ' ') AS code
    FROM conditions
    WHERE lower(rtrim(ENCOUNTER, ' ')) IN (SELECT lower(rtrim(Id, ' ')) FROM encounters)
),
condition_flags AS (
    SELECT patient_key, count(*) AS condition_rows,
           max(CASE WHEN code = '44054006' THEN 1 ELSE 0 END) AS HasDiabetes,
           max(CASE WHEN code = '38341003' THEN 1 ELSE 0 END) AS HasHypertension
    FROM kept_conditions GROUP BY 1
),
recent AS (
    SELECT lower(rtrim(PATIENT, ' ')) AS patient_key,
           count(*) FILTER (WHERE START >= TIMESTAMP '2024-06-29 12:00:00' - INTERVAL 30 DAY) AS before_n,
           count(*) FILTER (WHERE START >= TIMESTAMP '2024-06-30 12:00:00' - INTERVAL 30 DAY) AS after_n
    FROM current_encounters
    GROUP BY 1
),
lists AS (
    SELECT p.patient_key,
           r.before_n > 0 AND ((c.HasDiabetes = 1 AND c.HasHypertension = 1) OR c.condition_rows * r.before_n >= 3) AS in_before,
           r.after_n > 0 AND ((c.HasDiabetes = 1 AND c.HasHypertension = 1) OR c.condition_rows * r.after_n >= 3) AS in_after,
           c.condition_rows * r.before_n AS before_total, c.condition_rows * r.after_n AS after_total
    FROM current_patients p
    JOIN condition_flags c ON c.patient_key = p.patient_key
    JOIN recent r ON r.patient_key = p.patient_key
)
SELECT patient_key AS PatientID, CASE WHEN in_after THEN 'new' ELSE 'resolved' END AS change,
       CASE WHEN in_after THEN after_total ELSE before_total END AS Total30DayEncounters
FROM lists
WHERE in_before <> in_after
