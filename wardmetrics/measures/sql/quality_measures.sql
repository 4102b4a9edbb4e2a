-- All five measures for every reported year.
-- uses: measure_readmission, measure_ed_utilization, control_measures
FROM measure_readmission UNION ALL FROM measure_ed_utilization UNION ALL FROM control_measures
