-- The last stay of each run of readmissions, found by walking back from the ends.
-- uses: inpatient_stays
WITH RECURSIVE chained AS (
    FROM inpatient_stays
    WHERE is_acute AND NOT is_planned AND patient_id IS NOT NULL AND admitted_at <= discharged_at
),
links AS (
    SELECT stay.encounter_id, stay.patient_id, stay.discharged_at,
           first(later.encounter_id ORDER BY later.admitted_at, later.encounter_id) AS successor
    FROM chained stay
    LEFT JOIN chained later
           ON later.patient_id = stay.patient_id AND stay.discharged_at < later.admitted_at
          AND later.admitted_at - stay.discharged_at <= INTERVAL 30 DAYS
    GROUP BY ALL
),
walk AS (
    SELECT encounter_id, patient_id, encounter_id AS last_encounter_id,
           discharged_at AS last_discharged_at, 0::BIGINT AS readmissions_ahead
    FROM links
    WHERE successor IS NULL
    UNION ALL
    SELECT links.encounter_id, links.patient_id, last_encounter_id, last_discharged_at,
           readmissions_ahead + 1
    FROM walk JOIN links ON links.successor = walk.encounter_id
)
FROM walk
