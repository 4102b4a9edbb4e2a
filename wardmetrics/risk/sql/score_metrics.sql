-- ROC area (from the positives' mid-ranks), average precision and top-decile capture.
-- uses: baseline_scores
WITH ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
           avg(positive::INTEGER) OVER (PARTITION BY score_name ORDER BY score DESC) AS precision,
           row_number() OVER (PARTITION BY score_name ORDER BY score DESC, encounter_id)
               <= greatest(count(*) OVER (PARTITION BY score_name) // 10, 1) AS in_top_tenth
    FROM baseline_scores
    WHERE score IS NOT NULL
    WINDOW rising AS (PARTITION BY score_name ORDER BY score)
)
SELECT score_name, count(score) AS stays, count(*) FILTER (positive) AS readmissions,
       (avg(mid_rank) FILTER (positive) - (readmissions + 1) / 2)
           / nullif(stays - readmissions, 0) AS roc_auc,
       avg(precision) FILTER (positive) AS average_precision,
       avg(in_top_tenth::INTEGER) FILTER (positive) AS top_decile_capture
FROM (VALUES ('age_at_admit'), ('length_of_stay_days'), ('prior_inpatient_365d'),
             ('total_claim_cost')) names (score_name)
LEFT JOIN ranked USING (score_name)
GROUP BY score_name
