-- Classified inpatient stays with the patient's next unplanned acute admission.
-- uses: admissions, planned_procedure_encounters
WITH classified AS (
    SELECT encounter_id, patient_id, admitted_at, discharged_at, encounter_description,
           total_claim_cost, clock_hours / 24 AS length_of_stay_days,
           (encounter_id IN (FROM planned_procedure_encounters)
            OR encounter_description IN (
                SELECT code FROM code_lists WHERE list_name = 'planned_admission')
           ) IS TRUE AS is_planned,
           clock_hours <= 720 AS is_acute
    FROM admissions
),
candidates AS (SELECT patient_id, admitted_at FROM classified WHERE is_acute AND NOT is_planned)
SELECT stay.*, min(later.admitted_at) AS next_unplanned_admitted_at
FROM classified stay
LEFT JOIN candidates later
       ON later.patient_id = stay.patient_id AND stay.discharged_at < later.admitted_at
GROUP BY ALL
