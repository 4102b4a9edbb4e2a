-- The twelve numeric features and the label of every index stay.
-- uses: readmission_mart
SELECT encounter_id, patient_id, age_at_admit::DOUBLE AS age_at_admit,
       (gender = 'F')::DOUBLE AS is_female, length_of_stay_days,
       COLUMNS('^(prior_inpatient|ed_visits|active_medications|has)_')::DOUBLE,
       readmitted_30d::INTEGER AS label
FROM readmission_mart
