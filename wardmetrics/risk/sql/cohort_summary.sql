-- The size and base rate of the stays that have every feature.
-- uses: risk_features
SELECT count(*) AS index_stays, count(DISTINCT patient_id) AS patients,
       count(*) FILTER (label = 1) AS readmissions, printf('%.4f', avg(label))::DOUBLE AS base_rate
FROM risk_features
WHERE COLUMNS(*) IS NOT NULL
