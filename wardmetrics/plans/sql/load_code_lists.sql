-- How often each code-list entry is listed and how many raw rows it matches.
WITH used (list_name, code) AS (
    SELECT 'chronic_condition', code FROM raw_conditions
    UNION ALL SELECT 'planned_admission', description FROM raw_encounters
    UNION ALL SELECT 'planned_procedure', code FROM raw_procedures
),
listed AS (
    SELECT list_name, code, category, count(*) AS times_listed
    FROM code_lists
    WHERE list_name IN ('chronic_condition', 'planned_admission', 'planned_procedure')
    GROUP BY ALL
)
SELECT listed.*, count(nullif(used.code, '')) AS matched_rows
FROM listed LEFT JOIN used ON used.list_name = listed.list_name AND used.code = listed.code
GROUP BY ALL
