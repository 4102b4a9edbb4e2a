-- Typed diagnoses, one row per raw row.
WITH filled AS (SELECT nullif(COLUMNS(*), '') FROM raw_conditions)
SELECT patient AS patient_id, encounter AS encounter_id, code AS snomed_code,
       description AS condition_description, start::DATE AS onset_date, stop::DATE AS resolved_date
FROM filled
