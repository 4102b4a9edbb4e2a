-- Yearly blood-pressure control.
-- uses: control_measures
FROM control_measures WHERE measure_id = 'bp_control_lt140_90'
