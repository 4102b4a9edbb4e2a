-- Patient ids that encounters or diagnoses use but the patient table lacks.
-- uses: stage_patients, stage_encounters, stage_conditions
WITH used (relation, patient_id) AS (
    SELECT 'stage_encounters', patient_id FROM stage_encounters
    UNION ALL
    SELECT 'stage_conditions', patient_id FROM stage_conditions
)
SELECT *, count(*) AS orphan_rows
FROM used ANTI JOIN stage_patients USING (patient_id)
WHERE patient_id IS NOT NULL
GROUP BY ALL
