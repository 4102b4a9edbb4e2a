-- Typed patients, one row per raw row.
WITH filled AS (SELECT nullif(COLUMNS(*), '') FROM raw_patients)
SELECT id AS patient_id, birthdate::DATE AS birth_date, deathdate::DATE AS death_date,
       gender, race, ethnicity, state, county
FROM filled
