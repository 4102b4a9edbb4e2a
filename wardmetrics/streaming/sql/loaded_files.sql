-- Delivered files and their accepted records, by source table and status.
-- uses: inspect_extract_files
SELECT source_table, status, count(*) AS file_count,
       sum(if(status = 'ok', record_count, 0))::BIGINT AS stored_records,
       max(delivered_at) AS last_delivered_at
FROM inspect_extract_files JOIN extract_files USING (file_id, source_table)
GROUP BY ALL
