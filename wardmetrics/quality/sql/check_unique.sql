-- Patient and encounter ids that occur more than once.
-- uses: stage_patients, stage_encounters
WITH ids (relation, column_name, key_value) AS (
    SELECT 'stage_patients', 'patient_id', patient_id FROM stage_patients
    UNION ALL
    SELECT 'stage_encounters', 'encounter_id', encounter_id FROM stage_encounters
)
SELECT *, count(key_value) AS occurrences FROM ids GROUP BY ALL HAVING occurrences > 1
