-- Every field of every delivered file, by record (0 is the header) and place in the record.
-- The text is read as a sequence of fields, each with the comma or line end that closes it.
WITH tokens AS (
    SELECT file_id, unnest(pieces) AS token, generate_subscripts(pieces, 1) AS n
    FROM (
        SELECT file_id,
               regexp_extract_all(regexp_replace(content, '^\x{FEFF}', '') || chr(10),
                                  '(?:"[^"]*"|[^",\n])*[,\n]') AS pieces
        FROM extract_files
    )
),
fields AS (
    SELECT file_id, n, regexp_replace(token, '(,|\r?\n)$', '') AS field,
           count(*) FILTER (ends_with(token, chr(10))) OVER (
               PARTITION BY file_id ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS line
    FROM tokens
),
filled AS (FROM fields QUALIFY field <> '' OR count(*) OVER (PARTITION BY file_id, line) > 1)
SELECT file_id,
       dense_rank() OVER (PARTITION BY file_id ORDER BY line) - 1 AS record,
       row_number() OVER (PARTITION BY file_id, line ORDER BY n) AS place,
       nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '') AS text
FROM filled
