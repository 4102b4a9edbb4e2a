-- Every stay with its patient, the first index rule that it fails, and two spans from discharge:
-- to the next unplanned admission (gap) and to the end of the extract (follow_up).
-- uses: inpatient_stays, admissions, stage_patients, extract_end
SELECT stay.*, organization_id, provider_id, payer_id, gender,
       year(stay.discharged_at) AS discharge_year,
       year(stay.admitted_at) - year(birth_date) AS age_at_admit,
       next_unplanned_admitted_at - stay.discharged_at AS gap,
       (gap <= INTERVAL 30 DAYS) IS TRUE AS readmitted_30d,
       CASE WHEN is_planned THEN 'planned'
            WHEN clock_hours IS NULL THEN 'missing_time'
            WHEN NOT is_acute THEN 'not_acute'
            WHEN patient.patient_id IS NULL THEN 'unknown_patient'
            WHEN death_date <= stay.discharged_at::DATE THEN 'died'
            WHEN follow_up < INTERVAL 30 DAYS THEN 'short_follow_up'
            ELSE 'index_stay' END AS outcome
FROM (SELECT *, (FROM extract_end) - discharged_at AS follow_up FROM inpatient_stays) stay
JOIN admissions USING (encounter_id)
LEFT JOIN (SELECT DISTINCT * FROM stage_patients) patient ON patient.patient_id = stay.patient_id
