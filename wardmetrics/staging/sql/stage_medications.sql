-- Typed prescriptions, one row per raw row. The first 19 characters are the time without its zone.
WITH filled AS (SELECT nullif(COLUMNS(*), '') FROM raw_medications)
SELECT patient AS patient_id, encounter AS encounter_id, code AS rxnorm_code,
       description AS medication_description,
       start[:19]::TIMESTAMP AS started_at, stop[:19]::TIMESTAMP AS stopped_at,
       dispenses::INTEGER AS dispenses, totalcost::DOUBLE AS total_cost
FROM filled
