-- Typed procedures from the sound files, less the records with an unreadable time.
-- uses: delivered_records, find_typing_errors
WITH readable AS (
    FROM delivered_records record
    ANTI JOIN find_typing_errors error
           ON error.file_id = record.file_id AND bad_value = cell[time_column]
    WHERE source_table = 'procedures'
)
SELECT file_id, cell['patient'] AS patient_id, cell['encounter'] AS encounter_id,
       cell[time_column][:19]::TIMESTAMP AS performed_at, cell['code'] AS snomed_code,
       cell['description'] AS procedure_description, time_column
FROM readable
