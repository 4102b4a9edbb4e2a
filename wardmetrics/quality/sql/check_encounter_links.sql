-- Clinical rows by how they link to an encounter of the same patient.
-- uses: stage_encounters, stage_conditions, stage_observations, stage_medications, stage_procedures
WITH details (relation, encounter_id, patient_id) AS (
    SELECT 'stage_conditions', encounter_id, patient_id FROM stage_conditions
    UNION ALL SELECT 'stage_observations', encounter_id, patient_id FROM stage_observations
    UNION ALL SELECT 'stage_medications', encounter_id, patient_id FROM stage_medications
    UNION ALL SELECT 'stage_procedures', encounter_id, patient_id FROM stage_procedures
)
SELECT relation,
       CASE WHEN detail.encounter_id IS NULL THEN 'no_encounter'
            WHEN visit.encounter_id IS NULL THEN 'unknown_encounter'
            WHEN detail.patient_id IS NULL OR visit.patient_id IS NULL THEN 'no_patient'
            WHEN detail.patient_id <> visit.patient_id THEN 'other_patient'
            ELSE 'linked' END AS status,
       count(*) AS row_count
FROM details detail
LEFT JOIN (SELECT DISTINCT * FROM stage_encounters) visit
       ON visit.encounter_id = detail.encounter_id
GROUP BY ALL
