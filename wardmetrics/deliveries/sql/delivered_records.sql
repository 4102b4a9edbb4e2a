-- The records of the sound files, each as a map from lower-case column name to text.
-- uses: delivered_cells, inspect_extract_files
WITH headers AS (
    SELECT file_id, lower(text) AS name, min(place) AS place
    FROM delivered_cells
    WHERE record = 0 AND text IS NOT NULL
    GROUP BY ALL
)
SELECT file_id, source_table, map_from_entries(list((name, text))) AS cell,
       if(bool_or(name = 'start'), 'start', 'date') AS time_column
FROM delivered_cells
JOIN headers USING (file_id, place)
JOIN inspect_extract_files USING (file_id)
WHERE status = 'ok' AND record > 0
GROUP BY file_id, source_table, record
