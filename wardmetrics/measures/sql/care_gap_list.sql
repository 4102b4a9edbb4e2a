-- Cohort members with poor HbA1c control or uncontrolled blood pressure.
-- uses: control_verdicts
SELECT condition_group, measurement_year, patient_id,
       if(observed_at IS NULL, 'no_reading', 'out_of_range') AS gap,
       observed_at, a1c, systolic, diastolic
FROM control_verdicts
WHERE (measure_id = 'hba1c_poor_control_gt9' AND met)
   OR (measure_id = 'bp_control_lt140_90' AND NOT met)
