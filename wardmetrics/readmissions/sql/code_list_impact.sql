-- The readmission measure rebuilt from scratch without each category of planned-stay rules.
-- uses: stay_outcomes, stage_procedures, measurement_years, measure_readmission
WITH reasons AS (
    SELECT encounter_id, list_name, category
    FROM stay_outcomes JOIN code_lists ON code = encounter_description
    WHERE list_name = 'planned_admission'
    UNION
    SELECT encounter_id, list_name, category
    FROM stage_procedures JOIN code_lists ON code = snomed_code
    WHERE list_name = 'planned_procedure'
),
scenarios AS (
    SELECT list(DISTINCT {'list_name': list_name, 'category': category})
    FROM code_lists
    WHERE list_name IN ('planned_admission', 'planned_procedure')
),
unplanned AS (
    FROM (SELECT *, unnest((FROM scenarios), recursive := true) FROM stay_outcomes) stay
    ANTI JOIN reasons
           ON reasons.encounter_id = stay.encounter_id
          AND (reasons.list_name <> stay.list_name OR reasons.category <> stay.category)
    WHERE is_acute
),
rebuilt AS (
    SELECT stay.list_name, stay.category, stay.discharge_year::INTEGER AS measurement_year,
           count(DISTINCT stay.encounter_id) FILTER (later.encounter_id IS NOT NULL) AS numerator,
           count(DISTINCT stay.encounter_id) AS denominator
    FROM unplanned stay
    JOIN stage_patients patient ON patient.patient_id = stay.patient_id
    LEFT JOIN unplanned later
           ON later.patient_id = stay.patient_id AND later.list_name = stay.list_name
          AND later.category = stay.category AND stay.discharged_at < later.admitted_at
          AND later.admitted_at - stay.discharged_at <= INTERVAL 30 DAYS
    WHERE (death_date <= stay.discharged_at::DATE) IS NOT TRUE
      AND stay.follow_up >= INTERVAL 30 DAYS
      AND stay.discharge_year IN (FROM measurement_years)
    GROUP BY ALL
)
SELECT rebuilt.*, rebuilt.numerator - coalesce(today.numerator, 0) AS numerator_change,
       rebuilt.denominator - coalesce(today.denominator, 0) AS denominator_change
FROM rebuilt LEFT JOIN measure_readmission today USING (measurement_year)
