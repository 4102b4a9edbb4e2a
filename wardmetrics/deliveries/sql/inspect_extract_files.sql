-- The status and size of each delivered file.
-- uses: delivered_cells
WITH records AS (
    SELECT file_id, record, count(*) AS width, list(lower(text)) AS names
    FROM delivered_cells
    GROUP BY ALL
),
shapes AS (
    SELECT file_id, arg_min(names, record) AS header, max(record) AS records,
           count(DISTINCT width) AS widths
    FROM records
    GROUP BY ALL
)
SELECT file_id, source_table,
       CASE WHEN length(regexp_replace(content, '[^"]', '', 'g')) % 2 = 1 OR widths > 1
                 THEN 'malformed'
            WHEN header IS NULL THEN 'empty'
            WHEN source_table = 'encounters' AND header @> [
                     'id', 'start', 'stop', 'patient', 'organization', 'provider', 'payer',
                     'encounterclass', 'code', 'description', 'total_claim_cost', 'payer_coverage',
                     'reasoncode', 'reasondescription'] THEN 'ok'
            WHEN source_table = 'procedures' AND header && ['start', 'date']
                 AND header @> ['patient', 'encounter', 'code', 'description'] THEN 'ok'
            ELSE 'incomplete' END AS status,
       if(status IN ('ok', 'incomplete'), len(header), NULL)::INTEGER AS header_fields,
       if(status IN ('ok', 'incomplete'), records, NULL) AS record_count
FROM extract_files LEFT JOIN shapes USING (file_id)
