-- Prescriptions running at every admission.
-- uses: admissions, stage_medications
SELECT stay.encounter_id, stay.patient_id,
       count(*) FILTER (
           stay.admitted_at >= drug.started_at
           AND stay.admitted_at < coalesce(drug.stopped_at, 'infinity')
       ) AS active_medications_at_admit
FROM admissions stay LEFT JOIN stage_medications drug USING (patient_id)
GROUP BY ALL
