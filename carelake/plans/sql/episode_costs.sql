-- Care and drugs of each chain of readmissions until 30 days after its last time.
WITH current_encounters AS (
    SELECT * EXCLUDE (version_rank) FROM (
        SELECT *, lower(rtrim(Id, ' ')) AS encounter_key,
               row_number() OVER (PARTITION BY lower(rtrim(Id, ' '))
                                  ORDER BY STOP DESC NULLS LAST, TOTAL_CLAIM_COST DESC NULLS LAST, START DESC,
                                           -- remaining ties: the greatest row in column order
                                           Id DESC, PATIENT DESC NULLS LAST, ORGANIZATION DESC NULLS LAST,
                                           PROVIDER DESC NULLS LAST, PAYER DESC NULLS LAST, ENCOUNTERCLASS DESC NULLS LAST,
                                           CODE DESC, DESCRIPTION DESC, BASE_ENCOUNTER_COST DESC NULLS LAST,
                                           PAYER_COVERAGE DESC NULLS LAST, REASONCODE DESC NULLS LAST,
                                           REASONDESCRIPTION DESC NULLS LAST) AS version_rank
        FROM encounters)
    WHERE version_rank = 1
),
stays AS (
    SELECT encounter_key AS CurrentEncounterId, lower(rtrim(PATIENT, ' ')) AS PatientId, START, STOP, ENCOUNTERCLASS
    FROM current_encounters
    WHERE lower(rtrim(ENCOUNTERCLASS, ' ')) = 'inpatient'
),
readmissions AS (
    SELECT CurrentEncounterId, PatientId, START AS AdmissionDate, STOP AS DischargeDate,
           lead(START) OVER w AS NextAdmissionDate, lead(ENCOUNTERCLASS) OVER w AS NextClass,
           CASE WHEN date_diff('day', CAST(STOP AS DATE), CAST(lead(START) OVER w AS DATE)) <= 30
                THEN 'yes' ELSE 'no' END AS Is_30_Day_Readmission
    FROM stays
    WINDOW w AS (PARTITION BY PatientId ORDER BY START, CurrentEncounterId)
),
marked AS (
    SELECT *, CASE WHEN lag(Is_30_Day_Readmission) OVER w = 'yes' THEN 0 ELSE 1 END AS starts_chain
    FROM readmissions
    WINDOW w AS (PARTITION BY PatientId ORDER BY AdmissionDate, CurrentEncounterId)
),
numbered AS (
    SELECT *, sum(starts_chain) OVER (PARTITION BY PatientId ORDER BY AdmissionDate, CurrentEncounterId
                                      ROWS UNBOUNDED PRECEDING) AS chain
    FROM marked
),
known_encounters AS (SELECT DISTINCT lower(rtrim(Id, ' ')) AS encounter_key FROM encounters),
episodes AS (
    SELECT arg_min(CurrentEncounterId, (AdmissionDate, CurrentEncounterId)) AS first_encounter_id, PatientId,
           min(AdmissionDate) AS first_admission, max(greatest(AdmissionDate, DischargeDate)) + INTERVAL 30 DAY AS episode_end
    FROM numbered WHERE PatientId IS NOT NULL GROUP BY PatientId, chain
),
records AS (
    SELECT lower(rtrim(PATIENT, ' ')) AS patient, START, 1 AS visit, TOTAL_CLAIM_COST AS cost, PAYER_COVERAGE AS paid FROM current_encounters
    UNION ALL
    SELECT lower(rtrim(PATIENT, ' ')), START, 0, TOTALCOST, PAYER_COVERAGE
    FROM (SELECT DISTINCT * FROM medications) m JOIN known_encounters k ON lower(rtrim(m.ENCOUNTER, ' ')) = k.encounter_key
)
SELECT first_encounter_id, PatientId, first_admission, episode_end,
       count(*) FILTER (WHERE visit = 1) AS encounters, count(*) FILTER (WHERE visit = 0) AS prescriptions,
       coalesce(sum(cost) FILTER (WHERE visit = 1), 0) AS encounter_cost,
       coalesce(sum(cost) FILTER (WHERE visit = 0), 0) AS medication_cost, coalesce(sum(paid), 0) AS covered
FROM episodes e JOIN records r ON r.patient = e.PatientId AND r.START BETWEEN e.first_admission AND e.episode_end
GROUP BY ALL
