-- The readmission mart after all revisions.
-- uses: revised_raw_encounters
WITH raw_encounters AS (FROM revised_raw_encounters)
FROM (
-- inserts: readmission_mart
)
