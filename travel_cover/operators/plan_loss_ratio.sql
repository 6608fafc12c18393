-- Per plan: contracts, premium once each, paid out, loss ratio half up to 4 places.
WITH paid AS (SELECT c.contract_id, sum(p.amount) AS paid FROM payouts p JOIN claims c USING (claim_id) GROUP BY 1),
per AS (SELECT k.plan_id, count(*) AS n, sum(k.total_premium) AS premium, sum(paid.paid) AS paid
        FROM contracts k LEFT JOIN paid USING (contract_id) GROUP BY 1)
SELECT pl.plan_id, pl.plan_name, pl.is_active, coalesce(n, 0)::BIGINT AS contracts, coalesce(premium, 0)::DECIMAL(20,2) AS premium,
       coalesce(paid, 0)::DECIMAL(20,2) AS paid_out,
       CASE WHEN coalesce(premium, 0) = 0 THEN NULL
            ELSE (((2 * 10000 * (coalesce(paid, 0) * 100)::HUGEINT + (premium * 100)::HUGEINT) // (2 * (premium * 100)::HUGEINT)) / 10000.0)::DECIMAL(14,4) END AS loss_ratio
FROM plans pl LEFT JOIN per USING (plan_id)
