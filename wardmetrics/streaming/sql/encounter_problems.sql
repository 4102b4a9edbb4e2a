-- Each problem of each encounter, with the number of rows that have its id.
-- uses: stage_encounters, stage_patients, check_accepted_values
WITH seen AS (
    SELECT encounter_id, patient_id, encounter_class, count(*) AS occurrences
    FROM stage_encounters
    GROUP BY ALL
)
SELECT encounter_id, 'repeated_id' AS problem, occurrences FROM seen WHERE occurrences > 1
UNION ALL
SELECT encounter_id, if(patient_id IS NULL, 'null_patient', 'unknown_patient'), occurrences
FROM seen ANTI JOIN stage_patients USING (patient_id)
UNION ALL
SELECT encounter_id, 'unknown_class', occurrences
FROM seen SEMI JOIN check_accepted_values USING (encounter_class)
