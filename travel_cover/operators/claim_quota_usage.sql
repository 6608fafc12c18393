-- Active contracts with a plan: quota, claims filed in 2026, slots left.
WITH used AS (SELECT contract_id, count(*) AS n FROM claims WHERE year(filing_date) = 2026 GROUP BY 1)
SELECT k.contract_id, k.plan_id, pl.max_claims_per_year AS quota, coalesce(used.n, 0)::BIGINT AS used,
       greatest(pl.max_claims_per_year - coalesce(used.n, 0), 0)::BIGINT AS remaining
FROM contracts k JOIN plans pl USING (plan_id) LEFT JOIN used USING (contract_id)
WHERE k.contract_status = 'active'
