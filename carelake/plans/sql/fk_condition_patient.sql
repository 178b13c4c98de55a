-- Foreign-key check after the purge: kept conditions rows whose non-NULL PATIENT matches no patient Id.
SELECT PATIENT, ENCOUNTER, CODE, START
FROM conditions c
WHERE lower(rtrim(c.ENCOUNTER, ' ')) IN (SELECT lower(rtrim(Id, ' ')) FROM encounters)
  AND c.PATIENT IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM patients p WHERE lower(rtrim(p.Id, ' ')) = lower(rtrim(c.PATIENT, ' ')))
