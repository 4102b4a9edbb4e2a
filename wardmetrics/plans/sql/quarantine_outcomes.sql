-- How many rows of each staging relation have each outcome.
-- uses: kept_patients
WITH judged (relation, outcome) AS (
    SELECT 'stage_patients',
           CASE WHEN coalesce(id, '') = '' OR coalesce(birthdate, '') = '' THEN 'null_value'
                WHEN row_number() OVER (PARTITION BY id) > 1 THEN 'repeated_id' END
    FROM raw_patients
    UNION ALL
    SELECT 'stage_encounters',
           CASE WHEN coalesce(id, '') = '' OR coalesce(patient, '') = '' THEN 'null_value'
                WHEN patient NOT IN (SELECT id FROM kept_patients) THEN 'unknown_patient'
                WHEN encounterclass NOT IN ('', 'ambulatory', 'emergency', 'inpatient',
                                            'outpatient', 'urgentcare', 'wellness')
                    THEN 'unknown_class'
                WHEN row_number() OVER (PARTITION BY id) > 1 THEN 'repeated_id' END
    FROM raw_encounters
    UNION ALL
    SELECT 'stage_conditions',
           if(patient <> '' AND patient NOT IN (SELECT id FROM kept_patients),
              'unknown_patient', NULL)
    FROM raw_conditions
    UNION ALL
    SELECT 'stage_observations', if(coalesce(code, '') = '', 'null_value', NULL)
    FROM raw_observations WHERE type = 'numeric'
    UNION ALL SELECT 'stage_medications', NULL FROM raw_medications
    UNION ALL SELECT 'stage_procedures', NULL FROM raw_procedures
)
SELECT relation, coalesce(outcome, 'kept') AS outcome, count(*) AS row_count FROM judged GROUP BY ALL
