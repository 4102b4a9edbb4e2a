-- The five measures split by each demographic of the patient.
-- uses: stay_outcomes, stage_encounters, control_verdicts, stage_patients, measurement_years
WITH counted (measure_id, measurement_year, patient_id, hits) AS (
    SELECT 'readmission_30d_unplanned', discharge_year, patient_id, readmitted_30d::INTEGER
    FROM stay_outcomes WHERE outcome = 'index_stay'
    UNION ALL
    SELECT 'ed_visits_per_1000_patients', year(started_at), patient_id,
           count(DISTINCT encounter_id) FILTER (encounter_class = 'emergency')
    FROM stage_encounters GROUP BY ALL
    UNION ALL
    SELECT measure_id, measurement_year, patient_id, met::INTEGER FROM control_verdicts
),
stratified AS (
    FROM (FROM counted LEFT JOIN (SELECT DISTINCT * FROM stage_patients) USING (patient_id))
    UNPIVOT INCLUDE NULLS (stratum FOR dimension IN (gender, race, ethnicity, state, county))
)
SELECT measure_id, measurement_year::INTEGER AS measurement_year, dimension, stratum,
       sum(hits)::BIGINT AS numerator, count(*) AS denominator,
       if(measure_id = 'ed_visits_per_1000_patients',
          floor(1000 * numerator / denominator * 10 + 0.5) / 10,
          floor(numerator / denominator * 10000 + 0.5) / 10000) AS rate
FROM stratified SEMI JOIN measurement_years USING (measurement_year)
GROUP BY measure_id, measurement_year, dimension, stratum
