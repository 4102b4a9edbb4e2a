-- Each patient's last readable HbA1c of each year; the highest wins a tie.
-- uses: stage_observations
SELECT patient_id, year(observed_at)::INTEGER AS measurement_year, observed_at, value_numeric AS a1c
FROM stage_observations
WHERE loinc_code = '4548-4'
  AND patient_id IS NOT NULL AND observed_at IS NOT NULL AND value_numeric IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY patient_id, measurement_year ORDER BY observed_at DESC, a1c DESC) = 1
