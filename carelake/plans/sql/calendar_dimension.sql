-- One calendar row per date over whole years spanning every record START.
WITH starts AS (
    SELECT CAST(START AS DATE) AS d FROM encounters
    UNION ALL SELECT CAST(START AS DATE) FROM conditions
    UNION ALL SELECT CAST(START AS DATE) FROM medications
),
span AS (SELECT make_date(year(min(d)), 1, 1) AS lo, make_date(year(max(d)), 12, 31) AS hi FROM starts)
SELECT CAST(g.d AS DATE) AS date, CAST(year(g.d) AS INTEGER) AS year, CAST(quarter(g.d) AS INTEGER) AS quarter,
       CAST(month(g.d) AS INTEGER) AS month, CAST(date_trunc('month', g.d) AS DATE) AS month_start,
       CAST(isodow(g.d) AS INTEGER) AS iso_weekday
FROM span, generate_series(span.lo, span.hi, INTERVAL 1 DAY) AS g(d)
