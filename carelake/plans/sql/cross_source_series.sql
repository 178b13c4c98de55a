-- Monthly counts of current encounters and of kept conditions and medications, 2014-01 to 2024-12.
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
months AS (SELECT CAST(g.m AS DATE) AS period FROM generate_series(DATE '2014-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) AS g(m)),
known AS (SELECT DISTINCT lower(rtrim(Id, ' ')) AS k FROM encounters),
e AS (SELECT CAST(date_trunc('month', START) AS DATE) AS period, count(*) AS n FROM current_encounters GROUP BY 1),
c AS (SELECT CAST(date_trunc('month', START) AS DATE) AS period, count(*) AS n FROM conditions
      WHERE lower(rtrim(ENCOUNTER, ' ')) IN (SELECT k FROM known) GROUP BY 1),
m AS (SELECT CAST(date_trunc('month', START) AS DATE) AS period, count(*) AS n FROM medications
      WHERE lower(rtrim(ENCOUNTER, ' ')) IN (SELECT k FROM known) GROUP BY 1)
SELECT months.period, coalesce(e.n, 0) AS encounters, coalesce(c.n, 0) AS conditions, coalesce(m.n, 0) AS medications
FROM months LEFT JOIN e USING (period) LEFT JOIN c USING (period) LEFT JOIN m USING (period)
