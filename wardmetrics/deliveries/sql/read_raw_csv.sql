-- The records of the sound encounter files as text.
-- uses: delivered_records
SELECT file_id, cell['id'] AS id, cell['start'] AS start, cell['stop'] AS stop,
       cell['patient'] AS patient, cell['organization'] AS organization,
       cell['provider'] AS provider, cell['payer'] AS payer,
       cell['encounterclass'] AS encounterclass, cell['code'] AS code,
       cell['description'] AS description, cell['total_claim_cost'] AS total_claim_cost,
       cell['payer_coverage'] AS payer_coverage, cell['reasoncode'] AS reasoncode,
       cell['reasondescription'] AS reasondescription
FROM delivered_records
WHERE source_table = 'encounters'
