-- The highest systolic and diastolic value per patient and instant.
-- uses: stage_observations
WITH halves AS (
    SELECT patient_id, observed_at, loinc_code, value_numeric
    FROM stage_observations
    WHERE patient_id IS NOT NULL AND observed_at IS NOT NULL AND loinc_code IN ('8480-6', '8462-4')
)
FROM halves
PIVOT (max(value_numeric) FOR loinc_code IN ('8480-6' AS systolic, '8462-4' AS diastolic))
