-- The calendar years for which measures are reported.
-- uses: active_patients, extract_end
SELECT measurement_year
FROM active_patients
GROUP BY ALL
HAVING measurement_year >= 2015 AND measurement_year < year((FROM extract_end))
