-- The raw text of the version of each encounter that counts after all revisions.
WITH versions AS (FROM encounter_revisions UNION ALL BY NAME FROM raw_encounters)
SELECT * EXCLUDE (revised_at, voided)
FROM versions
QUALIFY row_number() OVER (
            PARTITION BY id ORDER BY revised_at DESC NULLS LAST, revision_id DESC) = 1
    AND voided IS NOT TRUE
