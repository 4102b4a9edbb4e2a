-- Each readmitted index stay beside its readmission.
-- uses: stay_outcomes
SELECT stay.encounter_id, stay.patient_id, later.encounter_id AS readmission_encounter_id,
       later.admitted_at AS readmitted_at, epoch(stay.gap) / 86400 AS gap_days,
       later.total_claim_cost AS readmission_cost,
       later.organization_id = stay.organization_id AS same_organization
FROM stay_outcomes stay
JOIN stay_outcomes later
  ON later.patient_id = stay.patient_id AND later.admitted_at = stay.next_unplanned_admitted_at
WHERE stay.outcome = 'index_stay' AND stay.readmitted_30d
  AND later.is_acute AND NOT later.is_planned
QUALIFY row_number() OVER (PARTITION BY stay.encounter_id ORDER BY later.encounter_id) = 1
