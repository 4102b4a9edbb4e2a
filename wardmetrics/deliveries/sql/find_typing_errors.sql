-- Unreadable times and amounts in the sound files.
-- uses: delivered_records
WITH checked AS (
    SELECT *, unnest(if(source_table = 'encounters',
                        ['start', 'stop', 'total_claim_cost', 'payer_coverage'],
                        [time_column])) AS column_name
    FROM delivered_records
)
SELECT file_id, column_name, cell[column_name] AS bad_value, count(*) AS occurrences
FROM checked
WHERE bad_value IS NOT NULL AND NOT if(
    column_name IN ('start', 'stop', 'date'),
    regexp_full_match(bad_value, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)?')
        AND TRY_CAST(bad_value[:19] AS TIMESTAMP) IS NOT NULL,
    regexp_full_match(bad_value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
GROUP BY ALL
