-- Yearly poor and good HbA1c control.
-- uses: control_measures
FROM control_measures WHERE measure_id LIKE 'hba1c%'
