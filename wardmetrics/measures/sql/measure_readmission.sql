-- The yearly unplanned readmission rate.
-- uses: stay_outcomes, measurement_years
SELECT 'readmission_30d_unplanned' AS measure_id, measurement_year,
       sum(readmitted_30d::INTEGER)::BIGINT AS numerator, count(*) AS denominator,
       floor(numerator / denominator * 10000 + 0.5) / 10000 AS rate, 'proportion' AS rate_unit
FROM stay_outcomes JOIN measurement_years ON measurement_year = discharge_year
WHERE outcome = 'index_stay'
GROUP BY measurement_year
