-- The diabetes and hypertension denominators by patient and year.
-- uses: patient_year_ages, chronic_onsets
WITH bands (condition_group, youngest, oldest) AS (
    VALUES ('diabetes', 18, 75), ('hypertension', 18, 85)
)
SELECT condition_group, measurement_year, patient_id
FROM bands NATURAL JOIN chronic_onsets NATURAL JOIN patient_year_ages
WHERE first_onset_date <= make_date(measurement_year, 12, 31)
  AND age_end_of_year BETWEEN youngest AND oldest
