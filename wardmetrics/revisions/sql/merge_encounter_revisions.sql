-- The typed encounters after all revisions.
-- uses: revised_raw_encounters
WITH raw_encounters AS (FROM revised_raw_encounters)
SELECT typed.*, revision_id
FROM (
-- inserts: stage_encounters
) typed
JOIN raw_encounters ON id = encounter_id
