-- Index stays with the history at admission and the readmission flag.
-- uses: index_stays, prior_visit_counts, active_medication_count, comorbidity_flags, stay_outcomes
SELECT *
FROM index_stays
JOIN prior_visit_counts USING (encounter_id, patient_id)
JOIN active_medication_count USING (encounter_id, patient_id)
JOIN comorbidity_flags USING (encounter_id, patient_id)
JOIN (SELECT encounter_id, readmitted_30d FROM stay_outcomes) USING (encounter_id)
