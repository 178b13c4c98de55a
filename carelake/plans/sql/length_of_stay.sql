-- Length of each current encounter in midnights crossed and whole minutes.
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
length_of_stay AS (
    SELECT encounter_key AS encounter_id, lower(rtrim(PATIENT, ' ')) AS patient_id,
           lower(rtrim(ENCOUNTERCLASS, ' ')) AS encounter_class,
           CASE WHEN STOP >= START THEN CAST(date_diff('day', CAST(START AS DATE), CAST(STOP AS DATE)) AS INTEGER) END AS los_days,
           CASE WHEN STOP >= START THEN CAST(floor((epoch(STOP) - epoch(START)) / 60) AS BIGINT) END AS los_minutes
    FROM current_encounters
)
SELECT * FROM length_of_stay
