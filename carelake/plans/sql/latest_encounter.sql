-- Each patient's latest current encounter (ties: greatest Id) with its reason.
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
)
SELECT patient_id, encounter_key AS encounter_id, START, ENCOUNTERCLASS, REASONCODE, REASONDESCRIPTION
FROM (SELECT *, lower(rtrim(PATIENT, ' ')) AS patient_id,
             row_number() OVER (PARTITION BY lower(rtrim(PATIENT, ' ')) ORDER BY START DESC, encounter_key DESC) AS latest
      FROM current_encounters WHERE PATIENT IS NOT NULL)
WHERE latest = 1
