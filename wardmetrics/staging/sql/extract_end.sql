-- The last instant that the extract covers.
-- uses: stage_encounters
SELECT max(ended_at) AS ended_at FROM stage_encounters
