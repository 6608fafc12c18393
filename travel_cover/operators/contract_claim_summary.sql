-- Per contract with existing customer, trip and plan: premium, claims,
-- approvals by assessment, exact paid out, success rate half up to 2 places,
-- and rank by paid out (highest first), then contract id.
WITH a AS (
  SELECT claim_id, bool_or(result = 'approved') AS ok FROM assessments GROUP BY claim_id
), pay AS (
  SELECT claim_id, sum(amount) AS paid FROM payouts GROUP BY claim_id
), per AS (
  SELECT c.contract_id, count(*) AS n, count(*) FILTER (WHERE a.ok) AS n_ok, sum(pay.paid) AS paid
  FROM claims c LEFT JOIN a USING (claim_id) LEFT JOIN pay USING (claim_id)
  GROUP BY c.contract_id
), rows AS (
  SELECT k.contract_id, cu.full_name AS customer_name, t.destination, pl.plan_name, k.total_premium,
         coalesce(per.n, 0) AS total_claims, coalesce(per.n_ok, 0) AS approved_claims,
         coalesce(per.paid, 0)::DECIMAL(20,2) AS total_paid_out
  FROM contracts k
  JOIN customers cu USING (customer_id)
  JOIN trips t USING (trip_id)
  JOIN plans pl USING (plan_id)
  LEFT JOIN per USING (contract_id)
)
SELECT contract_id, customer_name, destination, plan_name, total_premium,
       total_claims::BIGINT AS total_claims, approved_claims::BIGINT AS approved_claims, total_paid_out,
       CASE WHEN total_claims = 0 THEN 0.00::DECIMAL(5,2)
            ELSE (((20000::HUGEINT * approved_claims + total_claims) // (2 * total_claims)) / 100.0)::DECIMAL(5,2)
       END AS success_rate,
       row_number() OVER (ORDER BY total_paid_out DESC, contract_id)::BIGINT AS position
FROM rows
