-- Typed procedures in the newer layout. The first 19 characters are the time without its zone.
WITH filled AS (SELECT nullif(COLUMNS(*), '') FROM raw_procedures)
SELECT patient AS patient_id, encounter AS encounter_id, start[:19]::TIMESTAMP AS performed_at,
       code AS snomed_code, description AS procedure_description
FROM filled
