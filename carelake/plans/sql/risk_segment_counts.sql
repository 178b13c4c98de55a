-- Patients per risk segment and flag combination.
WITH known_encounters AS (SELECT DISTINCT lower(rtrim(Id, ' ')) AS encounter_key FROM encounters),
risk_stratification AS (
    SELECT lower(rtrim(c.PATIENT, ' ')) AS PatientId,
           max(CASE WHEN lower(c.DESCRIPTION) LIKE '%diabetes%' THEN 1 ELSE 0 END) AS Has_Diabetes,
           max(CASE WHEN lower(c.DESCRIPTION) LIKE '%hypertension%' THEN 1 ELSE 0 END) AS Has_Hypertension,
           max(CASE WHEN lower(c.DESCRIPTION) LIKE '%asthma%' THEN 1 ELSE 0 END) AS Has_Asthma
    FROM conditions c
    JOIN known_encounters k ON lower(rtrim(c.ENCOUNTER, ' ')) = k.encounter_key
    GROUP BY 1
),
segmented AS (
    SELECT *, CASE WHEN Has_Diabetes = 1 AND Has_Hypertension = 1
                   THEN 'High-Risk Comorbidity Cohort' ELSE 'Standard Care Cohort' END AS Clinical_Risk_Segment
    FROM risk_stratification
)
SELECT Clinical_Risk_Segment, Has_Diabetes, Has_Hypertension, Has_Asthma, count(*) AS patients
FROM segmented
GROUP BY ALL
