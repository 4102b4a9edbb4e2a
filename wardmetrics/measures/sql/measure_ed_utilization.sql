-- Yearly emergency visits per 1,000 active patients. The null patient counts as one.
-- uses: stage_encounters, measurement_years
SELECT 'ed_visits_per_1000_patients' AS measure_id, measurement_year,
       count(DISTINCT encounter_id) FILTER (encounter_class = 'emergency') AS numerator,
       count(DISTINCT coalesce(patient_id, '')) AS denominator,
       floor(1000 * numerator / denominator * 10 + 0.5) / 10 AS rate, 'per_1000' AS rate_unit
FROM stage_encounters JOIN measurement_years ON measurement_year = year(started_at)
GROUP BY measurement_year
