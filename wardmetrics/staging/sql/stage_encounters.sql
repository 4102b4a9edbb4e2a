-- Typed encounters, one row per raw row. The first 19 characters are the time without its zone.
WITH filled AS (SELECT nullif(COLUMNS(*), '') FROM raw_encounters)
SELECT id AS encounter_id, patient AS patient_id, organization AS organization_id,
       provider AS provider_id, payer AS payer_id, encounterclass AS encounter_class,
       start[:19]::TIMESTAMP AS started_at, stop[:19]::TIMESTAMP AS ended_at,
       code AS encounter_code, description AS encounter_description,
       total_claim_cost::DOUBLE AS total_claim_cost, payer_coverage::DOUBLE AS payer_coverage,
       reasoncode AS reason_code, reasondescription AS reason_description
FROM filled
