-- The yearly HbA1c and blood-pressure measures.
-- uses: control_verdicts
SELECT measure_id, measurement_year, count(*) FILTER (met) AS numerator, count(*) AS denominator,
       floor(numerator / denominator * 10000 + 0.5) / 10000 AS rate, 'proportion' AS rate_unit
FROM control_verdicts
GROUP BY measure_id, measurement_year
