-- Earlier inpatient and emergency visits at every admission.
-- uses: admissions, stage_encounters
WITH earlier AS (
    SELECT DISTINCT stay.encounter_id, stay.patient_id, visit.encounter_id AS visit_id,
           visit.encounter_class AS class, stay.admitted_at - visit.started_at AS ago
    FROM admissions stay
    LEFT JOIN stage_encounters visit
           ON visit.patient_id = stay.patient_id AND visit.started_at < stay.admitted_at
)
SELECT encounter_id, patient_id,
       count(*) FILTER (class = 'inpatient' AND ago <= INTERVAL 365 DAYS) AS prior_inpatient_365d,
       count(*) FILTER (class = 'emergency' AND ago <= INTERVAL 180 DAYS) AS ed_visits_180d
FROM earlier
GROUP BY ALL
