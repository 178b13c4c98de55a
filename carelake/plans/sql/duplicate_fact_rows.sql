-- Exact duplicate rows in the fact tables that have no key.
SELECT 'conditions' AS table_name, coalesce(sum(copies), 0) AS rows, count(*) AS distinct_rows,
       coalesce(sum(copies), 0) - count(*) AS duplicate_rows, count(*) FILTER (WHERE copies > 1) AS repeated_groups
FROM (SELECT whole_row, count(*) AS copies FROM (SELECT t AS whole_row FROM conditions t) GROUP BY whole_row)
UNION ALL
SELECT 'medications' AS table_name, coalesce(sum(copies), 0) AS rows, count(*) AS distinct_rows,
       coalesce(sum(copies), 0) - count(*) AS duplicate_rows, count(*) FILTER (WHERE copies > 1) AS repeated_groups
FROM (SELECT whole_row, count(*) AS copies FROM (SELECT t AS whole_row FROM medications t) GROUP BY whole_row)
UNION ALL
SELECT 'vital_signs' AS table_name, coalesce(sum(copies), 0) AS rows, count(*) AS distinct_rows,
       coalesce(sum(copies), 0) - count(*) AS duplicate_rows, count(*) FILTER (WHERE copies > 1) AS repeated_groups
FROM (SELECT whole_row, count(*) AS copies FROM (SELECT t AS whole_row FROM vital_signs t) GROUP BY whole_row)
