-- Encounters that contain an always-planned procedure.
-- uses: stage_procedures
SELECT DISTINCT encounter_id
FROM stage_procedures
WHERE encounter_id IS NOT NULL
  AND snomed_code IN (SELECT code FROM code_lists WHERE list_name = 'planned_procedure')
