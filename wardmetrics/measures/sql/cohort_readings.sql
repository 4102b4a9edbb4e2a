-- Cohort members of the reported years with the reading that they are judged by.
-- uses: condition_cohorts, latest_hba1c, latest_bp, measurement_years
WITH members AS (FROM condition_cohorts NATURAL JOIN measurement_years)
FROM members NATURAL LEFT JOIN latest_hba1c WHERE condition_group = 'diabetes'
UNION ALL BY NAME
FROM members NATURAL LEFT JOIN latest_bp WHERE condition_group = 'hypertension'
