-- The failures of each declared column check.
-- uses: check_unique, check_not_null, check_relationship, check_accepted_values
-- uses: readmission_mart, quality_measures
WITH found (check_name, relation, column_name, n) AS (
    VALUES ('unique', 'stage_patients', 'patient_id', 0),
           ('unique', 'stage_encounters', 'encounter_id', 0),
           ('not_null', 'stage_patients', 'patient_id', 0),
           ('not_null', 'stage_patients', 'birth_date', 0),
           ('not_null', 'stage_encounters', 'encounter_id', 0),
           ('not_null', 'stage_encounters', 'patient_id', 0),
           ('not_null', 'stage_observations', 'loinc_code', 0),
           ('relationship', 'stage_encounters', 'patient_id', 0),
           ('relationship', 'stage_conditions', 'patient_id', 0)
    UNION ALL SELECT 'unique', relation, column_name, 1 FROM check_unique
    UNION ALL SELECT 'not_null', relation, column_name, 1 FROM check_not_null
    UNION ALL SELECT 'relationship', relation, 'patient_id', orphan_rows FROM check_relationship
    UNION ALL
    SELECT 'accepted_values', 'stage_encounters', 'encounter_class', count(*)
    FROM check_accepted_values
    UNION ALL
    SELECT 'unique', 'readmission_mart', 'encounter_id', count(*)
    FROM (SELECT 1 FROM readmission_mart GROUP BY encounter_id HAVING count(encounter_id) > 1)
    UNION ALL
    SELECT 'not_null', 'readmission_mart', 'encounter_id', count(*) - count(encounter_id)
    FROM readmission_mart
    UNION ALL
    SELECT 'not_null', 'readmission_mart', 'readmitted_30d', count(*) - count(readmitted_30d)
    FROM readmission_mart
    UNION ALL
    SELECT 'not_null', 'quality_measures', 'measure_id', count(*) - count(measure_id)
    FROM quality_measures
    UNION ALL
    SELECT 'accepted_values', 'quality_measures', 'measure_id', count(DISTINCT measure_id)
    FROM quality_measures
    WHERE measure_id NOT IN ('readmission_30d_unplanned', 'ed_visits_per_1000_patients',
                             'hba1c_poor_control_gt9', 'hba1c_control_lt8', 'bp_control_lt140_90')
)
SELECT check_name, relation, column_name, sum(n)::BIGINT AS failures, sum(n) = 0 AS passed
FROM found
GROUP BY ALL
