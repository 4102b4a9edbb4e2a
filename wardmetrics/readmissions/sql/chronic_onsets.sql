-- The earliest onset of each chronic condition group per patient.
-- uses: stage_conditions
SELECT patient_id, category AS condition_group, min(onset_date) AS first_onset_date
FROM code_lists JOIN stage_conditions ON code = snomed_code
WHERE list_name = 'chronic_condition'
GROUP BY ALL
