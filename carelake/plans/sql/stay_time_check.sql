-- Encounter rows whose times cannot describe a finished visit.
SELECT Id, PATIENT, START, STOP, CASE WHEN STOP IS NULL THEN 'open' ELSE 'stop_before_start' END AS issue
FROM encounters
WHERE STOP IS NULL OR STOP < START
