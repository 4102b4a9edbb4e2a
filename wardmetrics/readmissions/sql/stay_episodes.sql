-- Overlapping and touching stays merged into episodes.
-- uses: admissions
WITH usable AS (FROM admissions WHERE patient_id IS NOT NULL AND admitted_at <= discharged_at),
openings AS (
    SELECT DISTINCT stay.patient_id, stay.admitted_at AS started_at
    FROM usable stay
    ANTI JOIN usable earlier
           ON earlier.patient_id = stay.patient_id AND earlier.admitted_at < stay.admitted_at
          AND earlier.discharged_at >= stay.admitted_at
)
SELECT stay.patient_id, started_at, max(discharged_at) AS ended_at, count(*) AS stays,
       count(DISTINCT organization_id) AS organizations,
       coalesce(sum(total_claim_cost), 0) AS total_claim_cost
FROM usable stay
ASOF JOIN openings ON openings.patient_id = stay.patient_id AND stay.admitted_at >= started_at
GROUP BY ALL
