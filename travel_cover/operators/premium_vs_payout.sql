-- Per summarised contract: premium and paid out, bubble size and VND text.
WITH a AS (SELECT claim_id, bool_or(result = 'approved') AS ok FROM assessments GROUP BY claim_id),
pay AS (SELECT claim_id, sum(amount) AS paid FROM payouts GROUP BY claim_id),
per AS (SELECT c.contract_id, count(*) AS n, count(*) FILTER (WHERE a.ok) AS n_ok, sum(pay.paid) AS paid
        FROM claims c LEFT JOIN a USING (claim_id) LEFT JOIN pay USING (claim_id) GROUP BY c.contract_id),
rows AS (
  SELECT k.contract_id, cu.full_name AS customer_name, k.total_premium, coalesce(per.paid, 0)::DECIMAL(20,2) AS total_paid_out,
         coalesce(per.n, 0) AS n, coalesce(per.n_ok, 0) AS n_ok
  FROM contracts k JOIN customers cu USING (customer_id) JOIN trips t USING (trip_id) JOIN plans pl USING (plan_id)
  LEFT JOIN per USING (contract_id)
)
SELECT contract_id, customer_name, total_premium, total_paid_out,
       CASE WHEN n = 0 THEN 0.00::DECIMAL(5,2) ELSE (((20000::HUGEINT * n_ok + n) // (2 * n)) / 100.0)::DECIMAL(5,2) END AS success_rate,
       greatest(10, 7 * n)::BIGINT AS bubble_size,
       format('{:,}', trunc(total_premium)::HUGEINT) || ' ₫' AS premium_text,
       format('{:,}', trunc(total_paid_out)::HUGEINT) || ' ₫' AS paid_out_text
FROM rows
