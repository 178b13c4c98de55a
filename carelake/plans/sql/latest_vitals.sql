-- The latest complete blood-pressure reading of each encounter (ties: greatest reading_id).
SELECT encounter_id, reading_id, measured_at, systolic_bp, diastolic_bp
FROM (SELECT lower(rtrim(ENCOUNTER, ' ')) AS encounter_id, reading_id, measured_at, systolic_bp, diastolic_bp,
             row_number() OVER (PARTITION BY lower(rtrim(ENCOUNTER, ' ')) ORDER BY measured_at DESC, reading_id DESC) AS latest
      FROM vital_signs
      WHERE ENCOUNTER IS NOT NULL AND systolic_bp IS NOT NULL AND diastolic_bp IS NOT NULL)
WHERE latest = 1
