-- Chronic conditions known at every admission.
-- uses: admissions, chronic_onsets
WITH known AS (
    SELECT encounter_id, patient_id,
           list(if(first_onset_date <= admitted_at::DATE, condition_group, '')) AS conditions
    FROM admissions LEFT JOIN chronic_onsets USING (patient_id)
    GROUP BY ALL
)
SELECT encounter_id, patient_id,
       list_contains(conditions, 'diabetes') AS has_diabetes,
       list_contains(conditions, 'hypertension') AS has_hypertension,
       list_contains(conditions, 'heart_failure') AS has_heart_failure,
       list_contains(conditions, 'coronary_heart_disease') AS has_coronary_heart_disease,
       list_contains(conditions, 'chronic_kidney_disease') AS has_chronic_kidney_disease,
       list_contains(conditions, 'copd') AS has_copd
FROM known
