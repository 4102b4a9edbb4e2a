-- Every published relation with its rows and its failed column checks.
-- uses: stage_patients, stage_encounters, stage_conditions, stage_observations, stage_medications
-- uses: stage_procedures, inpatient_stays, chronic_onsets, readmission_mart, quality_measures
-- uses: column_checks
WITH published (layer, relation, row_count) AS (
    SELECT 'reference', name, count(list_name)
    FROM (VALUES ('chronic_condition'), ('planned_admission'), ('planned_procedure')) lists (name)
    LEFT JOIN code_lists ON list_name = name
    GROUP BY name
    UNION ALL SELECT 'staging', 'stage_patients', count(*) FROM stage_patients
    UNION ALL SELECT 'staging', 'stage_encounters', count(*) FROM stage_encounters
    UNION ALL SELECT 'staging', 'stage_conditions', count(*) FROM stage_conditions
    UNION ALL SELECT 'staging', 'stage_observations', count(*) FROM stage_observations
    UNION ALL SELECT 'staging', 'stage_medications', count(*) FROM stage_medications
    UNION ALL SELECT 'staging', 'stage_procedures', count(*) FROM stage_procedures
    UNION ALL SELECT 'intermediate', 'inpatient_stays', count(*) FROM inpatient_stays
    UNION ALL SELECT 'intermediate', 'chronic_onsets', count(*) FROM chronic_onsets
    UNION ALL SELECT 'marts', 'readmission_mart', count(*) FROM readmission_mart
    UNION ALL SELECT 'marts', 'quality_measures', count(*) FROM quality_measures
)
SELECT layer, relation, if(layer = 'staging', 'view', 'table') AS kind, row_count,
       count(*) FILTER (NOT passed) AS failed_checks
FROM published LEFT JOIN column_checks USING (relation)
GROUP BY ALL
