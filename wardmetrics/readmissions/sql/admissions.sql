-- Distinct inpatient encounters with the number of full-hour marks that they span.
-- uses: stage_encounters
SELECT DISTINCT * RENAME (started_at AS admitted_at, ended_at AS discharged_at),
       floor(epoch(ended_at) / 3600) - floor(epoch(started_at) / 3600) AS clock_hours
FROM stage_encounters
WHERE encounter_class = 'inpatient'
