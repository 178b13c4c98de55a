-- Conditions and medications whose patient differs from every patient of the encounter they cite.
WITH encounter_patients AS (
    SELECT lower(rtrim(Id, ' ')) AS encounter_key, min(lower(rtrim(PATIENT, ' '))) AS encounter_patient,
           list(DISTINCT lower(rtrim(PATIENT, ' '))) FILTER (WHERE PATIENT IS NOT NULL) AS patients
    FROM encounters GROUP BY 1 HAVING count(PATIENT) > 0
)
SELECT 'conditions' AS source, lower(rtrim(f.PATIENT, ' ')) AS PATIENT, lower(rtrim(f.ENCOUNTER, ' ')) AS ENCOUNTER,
       e.encounter_patient, f.CODE, CAST(f.START AS TIMESTAMP) AS START
FROM conditions f JOIN encounter_patients e ON lower(rtrim(f.ENCOUNTER, ' ')) = e.encounter_key
WHERE f.PATIENT IS NOT NULL AND NOT list_contains(e.patients, lower(rtrim(f.PATIENT, ' ')))
UNION ALL
SELECT 'medications' AS source, lower(rtrim(f.PATIENT, ' ')) AS PATIENT, lower(rtrim(f.ENCOUNTER, ' ')) AS ENCOUNTER,
       e.encounter_patient, f.CODE, CAST(f.START AS TIMESTAMP) AS START
FROM medications f JOIN encounter_patients e ON lower(rtrim(f.ENCOUNTER, ' ')) = e.encounter_key
WHERE f.PATIENT IS NOT NULL AND NOT list_contains(e.patients, lower(rtrim(f.PATIENT, ' ')))
