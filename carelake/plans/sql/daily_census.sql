-- Inpatients present, admitted and discharged on each date between the first and last occupied dates.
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
    SELECT CAST(START AS DATE) AS admitted, CAST(STOP AS DATE) AS discharged
    FROM current_encounters
    WHERE lower(rtrim(ENCOUNTERCLASS, ' ')) = 'inpatient' AND STOP IS NOT NULL AND STOP >= START
),
days AS (
    SELECT CAST(d AS DATE) AS date
    FROM (SELECT min(admitted) AS lo, max(discharged - 1) AS hi FROM stays WHERE discharged > admitted),
         generate_series(lo, hi, INTERVAL 1 DAY) AS g(d)
)
SELECT d.date,
       (SELECT count(*) FROM stays s WHERE s.admitted <= d.date AND d.date < s.discharged) AS census,
       (SELECT count(*) FROM stays s WHERE s.admitted = d.date) AS admissions,
       (SELECT count(*) FROM stays s WHERE s.discharged = d.date) AS discharges
FROM days d
