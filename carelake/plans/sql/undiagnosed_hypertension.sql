-- Patients with high readings on two dates or more and no diagnosis of hypertension.
WITH high AS (
    SELECT lower(rtrim(PATIENT, ' ')) AS patient_id, measured_at FROM vital_signs
    WHERE systolic_bp BETWEEN 60 AND 260 AND diastolic_bp BETWEEN 30 AND 160 AND (systolic_bp >= 135 OR diastolic_bp >= 85)
),
diagnosed AS (
    SELECT lower(rtrim(PATIENT, ' ')) AS patient_id FROM conditions
    WHERE rtrim(CODE, ' ') = '38341003' AND PATIENT IS NOT NULL
      AND lower(rtrim(ENCOUNTER, ' ')) IN (SELECT lower(rtrim(Id, ' ')) FROM encounters)
)
SELECT patient_id, count(DISTINCT CAST(measured_at AS DATE)) AS high_days, min(measured_at) AS first_high_at, max(measured_at) AS last_high_at
FROM high WHERE patient_id NOT IN (SELECT patient_id FROM diagnosed)
GROUP BY patient_id HAVING high_days >= 2
