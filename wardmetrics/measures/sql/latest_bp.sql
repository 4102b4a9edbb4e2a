-- Each patient's last complete blood-pressure reading of each year.
-- uses: paired_bp_readings
SELECT patient_id, year(observed_at)::INTEGER AS measurement_year, observed_at, systolic, diastolic
FROM paired_bp_readings
WHERE systolic + diastolic IS NOT NULL
QUALIFY observed_at = max(observed_at) OVER (PARTITION BY patient_id, measurement_year)
