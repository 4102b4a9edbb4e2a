-- Index stays with their readmission flag.
-- uses: stay_outcomes
SELECT encounter_id, patient_id, discharged_at, readmitted_30d
FROM stay_outcomes
WHERE outcome = 'index_stay'
