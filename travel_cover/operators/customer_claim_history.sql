-- Per customer: contracts, premium, claims, approvals by assessment, paid out.
WITH a AS (SELECT claim_id, bool_or(result = 'approved') AS ok FROM assessments GROUP BY claim_id),
pay AS (SELECT claim_id, sum(amount) AS paid FROM payouts GROUP BY claim_id),
perk AS (SELECT c.contract_id, count(*) AS n, count(*) FILTER (WHERE a.ok) AS n_ok, sum(pay.paid) AS paid
         FROM claims c LEFT JOIN a USING (claim_id) LEFT JOIN pay USING (claim_id) GROUP BY 1),
perc AS (SELECT k.customer_id, count(*) AS contracts, sum(k.total_premium) AS premium, sum(perk.n) AS claims,
                sum(perk.n_ok) AS approved, sum(perk.paid) AS paid
         FROM contracts k LEFT JOIN perk USING (contract_id) GROUP BY 1)
SELECT cu.customer_id, cu.full_name, coalesce(contracts, 0)::BIGINT AS contracts, coalesce(premium, 0)::DECIMAL(20,2) AS premium,
       coalesce(claims, 0)::BIGINT AS claims, coalesce(approved, 0)::BIGINT AS approved_claims,
       coalesce(paid, 0)::DECIMAL(20,2) AS paid_out
FROM customers cu LEFT JOIN perc USING (customer_id)
