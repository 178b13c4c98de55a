-- Foreign-key check: encounters rows whose non-NULL PATIENT matches no patients Id.
SELECT Id, PATIENT
FROM encounters c
WHERE c.PATIENT IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM patients p WHERE lower(rtrim(p.Id, ' ')) = lower(rtrim(c.PATIENT, ' ')))
