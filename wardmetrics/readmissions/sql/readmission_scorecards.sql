-- Yearly readmission rate and cost by organization, provider and payer.
-- uses: stay_outcomes, measurement_years
WITH counted AS (
    FROM stay_outcomes WHERE outcome = 'index_stay' AND discharge_year IN (FROM measurement_years)
),
attributed AS (
    SELECT 'organization' AS dimension, organization_id AS member_id, name, counted.*
    FROM counted LEFT JOIN raw_organizations ON id = organization_id
    UNION ALL
    SELECT 'provider', provider_id, name, counted.*
    FROM counted LEFT JOIN raw_providers ON id = provider_id
    UNION ALL
    SELECT 'payer', payer_id, name, counted.* FROM counted LEFT JOIN raw_payers ON id = payer_id
)
SELECT dimension, member_id, discharge_year::INTEGER AS measurement_year,
       nullif(name, '') AS member_name, count(*) AS index_stays,
       count(*) FILTER (readmitted_30d) AS readmissions, avg(readmitted_30d::INTEGER) AS rate,
       coalesce(sum(total_claim_cost), 0) AS total_claim_cost
FROM attributed
GROUP BY ALL
