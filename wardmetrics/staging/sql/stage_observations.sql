-- Typed numeric observations. The first 19 characters are the time without its zone.
WITH filled AS (SELECT nullif(COLUMNS(*), '') FROM raw_observations WHERE type = 'numeric')
SELECT patient AS patient_id, encounter AS encounter_id, date[:19]::TIMESTAMP AS observed_at,
       code AS loinc_code, description AS observation_description,
       TRY_CAST(value AS DOUBLE) AS value_numeric, units
FROM filled
