-- Stays by the first rule that keeps them out of the readmission measure.
-- uses: stay_outcomes
SELECT discharge_year, outcome, count(*) AS stays, count(DISTINCT patient_id) AS patients
FROM stay_outcomes
GROUP BY ALL
