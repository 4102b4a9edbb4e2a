-- The yearly readmission rate under four windows.
-- uses: stay_outcomes
WITH swept AS (
    SELECT *, unnest([7, 30, 60, 90]) AS window_days
    FROM stay_outcomes
    WHERE outcome IN ('index_stay', 'short_follow_up')
)
SELECT window_days, discharge_year, count(*) AS index_stays,
       count(*) FILTER (gap <= to_days(window_days)) AS readmissions,
       readmissions / count(*) AS rate
FROM swept
WHERE follow_up >= to_days(window_days)
GROUP BY window_days, discharge_year
