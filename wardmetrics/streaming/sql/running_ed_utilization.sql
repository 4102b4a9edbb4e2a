-- Emergency visits per 1,000 active patients from 2015 on, the unfinished year included.
-- uses: stage_encounters
SELECT year(started_at)::INTEGER AS measurement_year,
       count(DISTINCT encounter_id) FILTER (encounter_class = 'emergency') AS numerator,
       count(DISTINCT coalesce(patient_id, '')) AS denominator,
       floor(1000 * numerator / denominator * 10 + 0.5) / 10 AS rate
FROM stage_encounters
WHERE measurement_year >= 2015
GROUP BY measurement_year
