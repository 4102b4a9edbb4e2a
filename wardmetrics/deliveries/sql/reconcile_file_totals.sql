-- Each sound encounter file against the warehouse, by record count and claim total.
-- uses: inspect_extract_files, read_raw_csv
SELECT file_id, any_value(record_count) AS csv_rows, count(stored.id) AS found_rows,
       coalesce(sum(TRY_CAST(sent.total_claim_cost AS DECIMAL(38, 6))), 0) AS csv_total,
       coalesce(sum(TRY_CAST(stored.total_claim_cost AS DECIMAL(38, 6))), 0) AS warehouse_total,
       abs(csv_total - warehouse_total) AS abs_diff,
       csv_rows = found_rows AND abs_diff < 0.01 AS passed
FROM inspect_extract_files
LEFT JOIN read_raw_csv sent USING (file_id)
LEFT JOIN (SELECT DISTINCT * FROM raw_encounters) stored ON stored.id = sent.id
WHERE status = 'ok' AND source_table = 'encounters'
GROUP BY file_id
