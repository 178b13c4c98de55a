-- Inpatient encounter rows as read, class matched ignoring case and trailing spaces.
SELECT Id, PATIENT, START, STOP, ENCOUNTERCLASS
FROM encounters
WHERE lower(rtrim(ENCOUNTERCLASS, ' ')) = 'inpatient'
