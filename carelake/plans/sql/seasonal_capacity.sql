-- Monthly inpatient bed-days and average census, with a seasonal index within the year and spikes flagged.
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
      AND CAST(STOP AS DATE) > CAST(START AS DATE)
),
occupied AS (
    SELECT CAST(date_trunc('month', g.d) AS DATE) AS month, count(*) AS bed_days
    FROM stays, generate_series(stays.admitted, stays.discharged - 1, INTERVAL 1 DAY) AS g(d)
    GROUP BY 1
),
months AS (
    SELECT CAST(g.m AS DATE) AS month
    FROM (SELECT min(month) AS lo, max(month) AS hi FROM occupied), generate_series(lo, hi, INTERVAL 1 MONTH) AS g(m)
),
census AS (
    SELECT months.month, coalesce(o.bed_days, 0) AS bed_days,
           coalesce(o.bed_days, 0) / day(last_day(months.month)) AS avg_census
    FROM months LEFT JOIN occupied o USING (month)
),
indexed AS (
    SELECT *, CASE WHEN avg(avg_census) OVER (PARTITION BY year(month)) = 0 THEN NULL
                   ELSE avg_census / avg(avg_census) OVER (PARTITION BY year(month)) END AS idx
    FROM census
)
SELECT month, bed_days, round(avg_census, 4) AS avg_census, round(idx, 4) AS seasonal_index,
       coalesce(idx >= 1.1, false) AS is_spike
FROM indexed
