-- The range of each baseline score's ROC area across discharge years.
-- uses: baseline_scores
WITH ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM baseline_scores
    WHERE score IS NOT NULL
    WINDOW rising AS (PARTITION BY score_name, discharge_year ORDER BY score)
),
folds AS (
    SELECT score_name, discharge_year,
           (avg(mid_rank) FILTER (positive) - (count(*) FILTER (positive) + 1) / 2)
               / nullif(count(*) FILTER (NOT positive), 0) AS area
    FROM ranked
    GROUP BY ALL
)
SELECT score_name, count(area) AS folds_used, count(discharge_year) - count(area) AS folds_skipped,
       min(area) AS roc_auc_min, max(area) AS roc_auc_max
FROM (VALUES ('age_at_admit'), ('length_of_stay_days'), ('prior_inpatient_365d'),
             ('total_claim_cost')) names (score_name)
LEFT JOIN folds USING (score_name)
GROUP BY score_name
