-- De-identified encounters: hashed keys, days since the first encounter, traits that 11 patients share.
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
visits AS (SELECT *, lower(rtrim(PATIENT, ' ')) AS visitor, min(START) OVER (PARTITION BY lower(rtrim(PATIENT, ' '))) AS first FROM current_encounters),
traits AS (
    SELECT patient_key, CAST(year(BIRTHDATE) // 10 * 10 AS INTEGER) AS birth_decade, GENDER AS gender, STATE AS state,
           count(*) OVER (PARTITION BY year(BIRTHDATE) // 10, GENDER, STATE) AS n
    FROM current_patients WHERE patient_key IN (SELECT visitor FROM visits)
)
SELECT sha256('release-1' || encounter_key) AS encounter_key, sha256('release-1' || visitor) AS patient_key,
       CASE WHEN visitor IS NOT NULL THEN CAST(date_diff('day', CAST(first AS DATE), CAST(START AS DATE)) AS INTEGER) END AS day,
       lower(rtrim(ENCOUNTERCLASS, ' ')) AS encounter_class,
       CASE WHEN STOP >= START THEN CAST(date_diff('day', CAST(START AS DATE), CAST(STOP AS DATE)) AS INTEGER) END AS los_days,
       REASONCODE AS reason_code, t.birth_decade, t.gender, t.state
FROM visits v LEFT JOIN traits t ON t.patient_key = v.visitor AND t.n >= 11
