-- The four built tables under a strict build, with the failed checks that hold each back.
-- uses: build_warehouse, column_checks
WITH upstream (name, relations) AS (
    VALUES ('chronic_onsets', ['stage_conditions']),
           ('inpatient_stays', ['stage_encounters', 'stage_procedures']),
           ('readmission_mart', ['stage_conditions', 'stage_encounters', 'stage_procedures',
                                 'stage_patients', 'stage_medications']),
           ('quality_measures', ['stage_conditions', 'stage_encounters', 'stage_procedures',
                                 'stage_patients', 'stage_medications', 'stage_observations',
                                 'readmission_mart'])
),
failed AS (
    SELECT [relation, if(check_name = 'relationship', 'stage_patients', relation)] AS inputs
    FROM column_checks
    WHERE NOT passed
),
blocked AS (
    SELECT name AS relation, count(inputs) AS blocking_checks
    FROM upstream LEFT JOIN failed ON relations @> inputs
    GROUP BY name
)
SELECT relation, if(blocking_checks = 0, 'built', 'skipped') AS status, blocking_checks,
       if(blocking_checks = 0, row_count, NULL) AS row_count
FROM blocked JOIN build_warehouse USING (relation)
