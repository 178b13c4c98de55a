-- How each reference column matches its key: exactly, only after folding case and trailing spaces, or not at all.
SELECT 'encounters' AS table_name, 'PATIENT' AS column_name,
       count(*) FILTER (WHERE PATIENT IN (SELECT Id FROM patients)) AS exact,
       count(*) FILTER (WHERE PATIENT NOT IN (SELECT Id FROM patients WHERE Id IS NOT NULL)
                          AND lower(rtrim(PATIENT, ' ')) IN (SELECT lower(rtrim(Id, ' ')) FROM patients)) AS folded,
       count(*) FILTER (WHERE PATIENT IS NOT NULL AND lower(rtrim(PATIENT, ' ')) NOT IN
                          (SELECT lower(rtrim(Id, ' ')) FROM patients WHERE Id IS NOT NULL)) AS unmatched,
       count(*) FILTER (WHERE PATIENT IS NULL) AS nulls
FROM encounters
UNION ALL
SELECT 'conditions' AS table_name, 'PATIENT' AS column_name,
       count(*) FILTER (WHERE PATIENT IN (SELECT Id FROM patients)) AS exact,
       count(*) FILTER (WHERE PATIENT NOT IN (SELECT Id FROM patients WHERE Id IS NOT NULL)
                          AND lower(rtrim(PATIENT, ' ')) IN (SELECT lower(rtrim(Id, ' ')) FROM patients)) AS folded,
       count(*) FILTER (WHERE PATIENT IS NOT NULL AND lower(rtrim(PATIENT, ' ')) NOT IN
                          (SELECT lower(rtrim(Id, ' ')) FROM patients WHERE Id IS NOT NULL)) AS unmatched,
       count(*) FILTER (WHERE PATIENT IS NULL) AS nulls
FROM conditions
UNION ALL
SELECT 'conditions' AS table_name, 'ENCOUNTER' AS column_name,
       count(*) FILTER (WHERE ENCOUNTER IN (SELECT Id FROM encounters)) AS exact,
       count(*) FILTER (WHERE ENCOUNTER NOT IN (SELECT Id FROM encounters WHERE Id IS NOT NULL)
                          AND lower(rtrim(ENCOUNTER, ' ')) IN (SELECT lower(rtrim(Id, ' ')) FROM encounters)) AS folded,
       count(*) FILTER (WHERE ENCOUNTER IS NOT NULL AND lower(rtrim(ENCOUNTER, ' ')) NOT IN
                          (SELECT lower(rtrim(Id, ' ')) FROM encounters WHERE Id IS NOT NULL)) AS unmatched,
       count(*) FILTER (WHERE ENCOUNTER IS NULL) AS nulls
FROM conditions
UNION ALL
SELECT 'medications' AS table_name, 'PATIENT' AS column_name,
       count(*) FILTER (WHERE PATIENT IN (SELECT Id FROM patients)) AS exact,
       count(*) FILTER (WHERE PATIENT NOT IN (SELECT Id FROM patients WHERE Id IS NOT NULL)
                          AND lower(rtrim(PATIENT, ' ')) IN (SELECT lower(rtrim(Id, ' ')) FROM patients)) AS folded,
       count(*) FILTER (WHERE PATIENT IS NOT NULL AND lower(rtrim(PATIENT, ' ')) NOT IN
                          (SELECT lower(rtrim(Id, ' ')) FROM patients WHERE Id IS NOT NULL)) AS unmatched,
       count(*) FILTER (WHERE PATIENT IS NULL) AS nulls
FROM medications
UNION ALL
SELECT 'medications' AS table_name, 'ENCOUNTER' AS column_name,
       count(*) FILTER (WHERE ENCOUNTER IN (SELECT Id FROM encounters)) AS exact,
       count(*) FILTER (WHERE ENCOUNTER NOT IN (SELECT Id FROM encounters WHERE Id IS NOT NULL)
                          AND lower(rtrim(ENCOUNTER, ' ')) IN (SELECT lower(rtrim(Id, ' ')) FROM encounters)) AS folded,
       count(*) FILTER (WHERE ENCOUNTER IS NOT NULL AND lower(rtrim(ENCOUNTER, ' ')) NOT IN
                          (SELECT lower(rtrim(Id, ' ')) FROM encounters WHERE Id IS NOT NULL)) AS unmatched,
       count(*) FILTER (WHERE ENCOUNTER IS NULL) AS nulls
FROM medications
UNION ALL
SELECT 'vital_signs' AS table_name, 'ENCOUNTER' AS column_name,
       count(*) FILTER (WHERE ENCOUNTER IN (SELECT Id FROM encounters)) AS exact,
       count(*) FILTER (WHERE ENCOUNTER NOT IN (SELECT Id FROM encounters WHERE Id IS NOT NULL)
                          AND lower(rtrim(ENCOUNTER, ' ')) IN (SELECT lower(rtrim(Id, ' ')) FROM encounters)) AS folded,
       count(*) FILTER (WHERE ENCOUNTER IS NOT NULL AND lower(rtrim(ENCOUNTER, ' ')) NOT IN
                          (SELECT lower(rtrim(Id, ' ')) FROM encounters WHERE Id IS NOT NULL)) AS unmatched,
       count(*) FILTER (WHERE ENCOUNTER IS NULL) AS nulls
FROM vital_signs
UNION ALL
SELECT 'vital_signs' AS table_name, 'PATIENT' AS column_name,
       count(*) FILTER (WHERE PATIENT IN (SELECT Id FROM patients)) AS exact,
       count(*) FILTER (WHERE PATIENT NOT IN (SELECT Id FROM patients WHERE Id IS NOT NULL)
                          AND lower(rtrim(PATIENT, ' ')) IN (SELECT lower(rtrim(Id, ' ')) FROM patients)) AS folded,
       count(*) FILTER (WHERE PATIENT IS NOT NULL AND lower(rtrim(PATIENT, ' ')) NOT IN
                          (SELECT lower(rtrim(Id, ' ')) FROM patients WHERE Id IS NOT NULL)) AS unmatched,
       count(*) FILTER (WHERE PATIENT IS NULL) AS nulls
FROM vital_signs
