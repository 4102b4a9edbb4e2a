-- Patients with an encounter starting in each year.
-- uses: stage_encounters
SELECT year(started_at)::INTEGER AS measurement_year, patient_id
FROM stage_encounters
WHERE started_at IS NOT NULL
GROUP BY ALL
