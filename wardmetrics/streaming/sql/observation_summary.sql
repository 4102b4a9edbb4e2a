-- Typed observations summed up by test and year.
-- uses: stage_observations
SELECT loinc_code, year(observed_at)::INTEGER AS observed_year, count(*) AS row_count,
       count(value_numeric) AS valued_rows,
       min(value_numeric) AS min_value, max(value_numeric) AS max_value
FROM stage_observations
GROUP BY ALL
