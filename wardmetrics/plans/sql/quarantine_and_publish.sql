-- The rows of each outcome, and the four tables built from the kept rows alone.
-- uses: kept_patients, quarantine_outcomes
WITH raw_patients AS (FROM kept_patients),
raw_encounters AS (
    SELECT DISTINCT * FROM main.raw_encounters
    WHERE id <> '' AND patient IN (SELECT id FROM kept_patients)
      AND coalesce(encounterclass, '') IN ('', 'ambulatory', 'emergency', 'inpatient',
                                           'outpatient', 'urgentcare', 'wellness')
),
raw_conditions AS (
    FROM main.raw_conditions
    WHERE coalesce(patient, '') = '' OR patient IN (SELECT id FROM kept_patients)
)
SELECT *, NULL::BIGINT AS numerator_total FROM quarantine_outcomes
UNION ALL SELECT 'chronic_onsets', 'built', count(*), NULL FROM (
-- inserts: chronic_onsets
)
UNION ALL SELECT 'inpatient_stays', 'built', count(*), NULL FROM (
-- inserts: inpatient_stays
)
UNION ALL SELECT 'readmission_mart', 'built', count(*), count(*) FILTER (readmitted_30d) FROM (
-- inserts: readmission_mart
)
UNION ALL SELECT 'quality_measures', 'built', count(*), coalesce(sum(numerator), 0)::BIGINT FROM (
-- inserts: quality_measures
)
