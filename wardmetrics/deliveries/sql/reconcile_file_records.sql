-- Delivered encounters that the warehouse lacks, and the columns in which the others differ.
-- uses: read_raw_csv
WITH sent AS (
    FROM (FROM read_raw_csv WHERE id IS NOT NULL)
    UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(* EXCLUDE (file_id, id))))
),
stored AS (FROM raw_encounters UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(* EXCLUDE (id)))))
SELECT DISTINCT file_id, sent.id AS encounter_id, coalesce(stored.name, 'missing') AS problem
FROM sent LEFT JOIN stored ON stored.id = sent.id AND stored.name = sent.name
WHERE stored.id IS NULL OR coalesce(sent.text, '') <> coalesce(stored.text, '')
