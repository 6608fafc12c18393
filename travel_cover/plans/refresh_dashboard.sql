-- Rows of each dashboard dataset the refresh writes.
SELECT 'portfolio_kpis' AS dataset, count(*)::BIGINT AS row_count FROM (
  WITH pay AS (SELECT c.contract_id, sum(p.amount) AS paid FROM payouts p JOIN claims c USING (claim_id) GROUP BY 1),
  summ AS (SELECT k.total_premium, coalesce(pay.paid, 0) AS paid
           FROM contracts k JOIN customers cu USING (customer_id) JOIN trips t USING (trip_id) JOIN plans pl USING (plan_id)
           LEFT JOIN pay USING (contract_id))
  SELECT
    (SELECT count(*) FROM contracts k JOIN customers cu USING (customer_id) JOIN trips t USING (trip_id)
       JOIN regions r ON r.region_id = t.region_id JOIN plans pl USING (plan_id) WHERE k.contract_status = 'active')::BIGINT AS active_contracts,
    (SELECT count(*) FROM claims c JOIN contracts k USING (contract_id) JOIN customers cu ON cu.customer_id = k.customer_id
       JOIN trips t ON t.trip_id = k.trip_id JOIN claim_types ct USING (claim_type_id)
       WHERE c.claim_status IN ('pending', 'under_review'))::BIGINT AS pending_claims,
    (SELECT coalesce(sum(total_premium), 0) FROM summ)::DECIMAL(20,2) AS premium_collected,
    (SELECT coalesce(sum(paid), 0) FROM summ)::DECIMAL(20,2) AS total_paid_out
)
UNION ALL
SELECT 'monthly_payout_series' AS dataset, count(*)::BIGINT AS row_count FROM (
  WITH m AS (
    SELECT year(payout_date) AS y, month(payout_date) AS mo, count(*) AS n, sum(amount)::DECIMAL(20,2) AS total_amount,
           sum((amount * 100)::HUGEINT) AS total_cents
    FROM payouts GROUP BY 1, 2
  )
  SELECT printf('%04d-%02d', y, mo) AS month_label, total_amount,
         ((2 * total_cents + 100 * n) // (200 * n))::DECIMAL(14,0) AS avg_amount
  FROM m
)
UNION ALL
SELECT 'claim_type_share' AS dataset, count(*)::BIGINT AS row_count FROM (
  WITH per AS (SELECT claim_type_id, count(*) AS n FROM claims GROUP BY claim_type_id),
  typed AS (SELECT ct.claim_type_id, ct.type_name, per.n FROM claim_types ct JOIN per USING (claim_type_id))
  SELECT claim_type_id, type_name, n::BIGINT AS total_claims,
         (((20000::HUGEINT * n + sum(n) OVER ()) // (2 * sum(n) OVER ())) / 100.0)::DECIMAL(5,2) AS share_pct
  FROM typed
)
UNION ALL
SELECT 'decisions_by_type' AS dataset, count(*)::BIGINT AS row_count FROM (
  WITH a AS (SELECT claim_id, bool_or(result = 'approved') AS ok, bool_or(result = 'rejected') AS nok
             FROM assessments GROUP BY claim_id),
  per AS (SELECT c.claim_type_id, count(*) FILTER (WHERE a.ok) AS n_ok, count(*) FILTER (WHERE a.nok) AS n_no
          FROM claims c LEFT JOIN a USING (claim_id) GROUP BY c.claim_type_id)
  SELECT ct.claim_type_id, ct.type_name, 'approved' AS decision, coalesce(n_ok, 0)::BIGINT AS claims
  FROM claim_types ct LEFT JOIN per USING (claim_type_id)
  UNION ALL
  SELECT ct.claim_type_id, ct.type_name, 'rejected', coalesce(n_no, 0)::BIGINT
  FROM claim_types ct LEFT JOIN per USING (claim_type_id)
)
UNION ALL
SELECT 'premium_vs_payout' AS dataset, count(*)::BIGINT AS row_count FROM (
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
)
UNION ALL
SELECT 'active_contracts' AS dataset, count(*)::BIGINT AS row_count FROM (
  SELECT k.contract_id, cu.full_name AS customer_name, cu.phone, t.destination, r.region_name, t.departure_date,
         t.return_date, t.num_travelers, pl.plan_name, pl.max_claims_per_year, k.total_premium, k.contract_status
  FROM contracts k JOIN customers cu USING (customer_id) JOIN trips t USING (trip_id)
  JOIN regions r ON r.region_id = t.region_id JOIN plans pl USING (plan_id)
  WHERE k.contract_status = 'active'
)
UNION ALL
SELECT 'pending_claims' AS dataset, count(*)::BIGINT AS row_count FROM (
  SELECT c.claim_id, c.filing_date, cu.full_name AS customer_name, cu.phone, t.destination, ct.type_name AS claim_type,
         ct.coverage_percentage, ct.max_coverage_amount, c.incident_description, c.claim_status,
         row_number() OVER (ORDER BY c.filing_date, c.claim_id)::BIGINT AS position
  FROM claims c JOIN contracts k USING (contract_id) JOIN customers cu ON cu.customer_id = k.customer_id
  JOIN trips t ON t.trip_id = k.trip_id JOIN claim_types ct USING (claim_type_id)
  WHERE c.claim_status IN ('pending', 'under_review')
)
