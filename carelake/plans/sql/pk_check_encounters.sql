-- Primary-key check of encounters: normalized Ids that are NULL or held by several rows.
SELECT lower(rtrim(Id, ' ')) AS Id, count(*) AS rows, count(DISTINCT whole_row) AS distinct_versions
FROM (SELECT Id, t AS whole_row FROM encounters t)
GROUP BY 1
HAVING count(*) >= 2 OR lower(rtrim(Id, ' ')) IS NULL
