-- The shipped rule lists beside the site's own.
WITH entries AS (
    SELECT *, true AS is_default
    FROM read_csv('<package>/sources/default_code_lists.csv', all_varchar = true, header = true)
    UNION ALL BY NAME
    SELECT *, false AS is_default
    FROM code_lists
    WHERE list_name IN ('chronic_condition', 'planned_admission', 'planned_procedure')
)
SELECT list_name, code, category,
       CASE WHEN bool_and(is_default) THEN 'default'
            WHEN bool_or(is_default) THEN 'both' ELSE 'site' END AS origin,
       min(description) FILTER (is_default) AS default_description,
       min(nullif(description, '')) FILTER (NOT is_default) AS site_description
FROM entries
GROUP BY ALL
