-- Foreign-key check: conditions rows whose non-NULL ENCOUNTER matches no encounters Id.
SELECT PATIENT, ENCOUNTER, CODE, START
FROM conditions c
WHERE c.ENCOUNTER IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM encounters p WHERE lower(rtrim(p.Id, ' ')) = lower(rtrim(c.ENCOUNTER, ' ')))
