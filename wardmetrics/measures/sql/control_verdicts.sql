-- Whether each cohort member counts in the numerator of each control measure.
-- uses: cohort_readings
SELECT 'hba1c_poor_control_gt9' AS measure_id, (a1c <= 9) IS NOT TRUE AS met, *
FROM cohort_readings WHERE condition_group = 'diabetes'
UNION ALL
SELECT 'hba1c_control_lt8', (a1c < 8) IS TRUE, *
FROM cohort_readings WHERE condition_group = 'diabetes'
UNION ALL
SELECT 'bp_control_lt140_90', (systolic < 140 AND diastolic < 90) IS TRUE, *
FROM cohort_readings WHERE condition_group = 'hypertension'
