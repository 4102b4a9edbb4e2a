-- The stays that the readmission measure counts.
-- uses: stay_outcomes
SELECT encounter_id, patient_id, admitted_at, discharged_at, discharge_year, encounter_description,
       gender, age_at_admit, length_of_stay_days, total_claim_cost
FROM stay_outcomes
WHERE outcome = 'index_stay'
