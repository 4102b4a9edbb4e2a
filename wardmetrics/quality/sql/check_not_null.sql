-- Staged rows that lack a required value.
-- uses: stage_patients, stage_encounters, stage_observations
SELECT 'stage_patients' AS relation, 'patient_id' AS column_name, patient_id,
       NULL::VARCHAR AS encounter_id
FROM stage_patients WHERE patient_id IS NULL
UNION ALL
SELECT 'stage_patients', 'birth_date', patient_id, NULL FROM stage_patients WHERE birth_date IS NULL
UNION ALL
SELECT 'stage_encounters', 'encounter_id', patient_id, encounter_id
FROM stage_encounters WHERE encounter_id IS NULL
UNION ALL
SELECT 'stage_encounters', 'patient_id', patient_id, encounter_id
FROM stage_encounters WHERE patient_id IS NULL
UNION ALL
SELECT 'stage_observations', 'loinc_code', patient_id, encounter_id
FROM stage_observations WHERE loinc_code IS NULL
