-- Features standardized and weighted by the stays before the latest discharge year.
-- uses: risk_features, index_stays
WITH complete AS (
    SELECT risk_features.*, discharge_year < max(discharge_year) OVER () AS is_training
    FROM risk_features JOIN index_stays USING (encounter_id)
    WHERE risk_features.age_at_admit + is_female IS NOT NULL
),
cells AS (
    FROM complete
    UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (encounter_id, patient_id, label, is_training))))
),
scaled AS (
    SELECT encounter_id, is_training, label, feature,
           if(is_training, count(*) FILTER (is_training) OVER (PARTITION BY feature) / 2
                           / count(*) FILTER (is_training) OVER (PARTITION BY feature, label),
              NULL) AS weight,
           (x - avg(x) FILTER (is_training) OVER (PARTITION BY feature)) / coalesce(
               nullif(stddev_pop(x) FILTER (is_training) OVER (PARTITION BY feature), 0), 1) AS z
    FROM cells
)
FROM scaled
PIVOT (any_value(z) FOR feature IN (
    'age_at_admit', 'is_female', 'length_of_stay_days', 'prior_inpatient_365d', 'ed_visits_180d',
    'active_medications_at_admit', 'has_diabetes', 'has_hypertension', 'has_heart_failure',
    'has_coronary_heart_disease', 'has_chronic_kidney_disease', 'has_copd'))
