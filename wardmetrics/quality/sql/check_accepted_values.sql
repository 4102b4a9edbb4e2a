-- Encounter classes outside the accepted ones.
-- uses: stage_encounters
SELECT encounter_class, count(*) AS occurrences
FROM stage_encounters
WHERE encounter_class NOT IN (
    'ambulatory', 'emergency', 'inpatient', 'outpatient', 'urgentcare', 'wellness')
GROUP BY ALL
