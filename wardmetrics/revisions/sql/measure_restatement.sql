-- The yearly measures before and after all revisions.
-- uses: quality_measures, revised_raw_encounters
WITH raw_encounters AS (FROM revised_raw_encounters),
restated AS (
-- inserts: quality_measures
)
SELECT measure_id, measurement_year,
       was.numerator AS old_numerator, was.denominator AS old_denominator, was.rate AS old_rate,
       now.numerator AS new_numerator, now.denominator AS new_denominator, now.rate AS new_rate,
       (old_numerator = new_numerator AND old_denominator = new_denominator) IS NOT TRUE AS changed
FROM quality_measures was FULL JOIN restated now USING (measure_id, measurement_year)
