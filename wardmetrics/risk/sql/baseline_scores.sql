-- Four mart columns as scores: one row per index stay and column, null scores included.
-- uses: stay_outcomes, prior_visit_counts
SELECT encounter_id, discharge_year, readmitted_30d AS positive,
       unnest(['age_at_admit', 'length_of_stay_days', 'prior_inpatient_365d', 'total_claim_cost'])
           AS score_name,
       unnest([age_at_admit, length_of_stay_days, prior_inpatient_365d, total_claim_cost]) AS score
FROM stay_outcomes JOIN prior_visit_counts USING (encounter_id)
WHERE outcome = 'index_stay'
