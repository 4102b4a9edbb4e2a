-- The year-end age of each active patient who survived the year.
-- uses: active_patients, stage_patients
SELECT DISTINCT measurement_year, patient_id,
       measurement_year - year(birth_date) AS age_end_of_year
FROM stage_patients NATURAL JOIN active_patients
WHERE (death_date <= make_date(measurement_year, 12, 31)) IS NOT TRUE
