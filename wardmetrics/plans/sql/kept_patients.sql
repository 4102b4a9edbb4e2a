-- The raw patients that pass every check, once each.
SELECT DISTINCT * FROM raw_patients WHERE id <> '' AND birthdate <> ''
