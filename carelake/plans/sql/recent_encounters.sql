-- Encounter rows starting at or after 30 days before the report clock 2024-06-30 12:00:00.
SELECT Id, PATIENT, START, lower(rtrim(ENCOUNTERCLASS, ' ')) AS class
FROM encounters
WHERE START >= TIMESTAMP '2024-06-30 12:00:00' - INTERVAL 30 DAY
