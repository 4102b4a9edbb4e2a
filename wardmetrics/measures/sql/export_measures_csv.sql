-- The measures, numbered in the order of the exported file.
-- uses: quality_measures
SELECT row_number() OVER (ORDER BY measure_id, measurement_year) AS line_number, *
FROM quality_measures
