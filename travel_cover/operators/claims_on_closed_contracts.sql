-- A contract's status on the day before a claim: the old status of its first
-- change logged for a later day, else the stored one.
WITH filed AS (
  SELECT c.claim_id, c.contract_id, c.filing_date, k.contract_status FROM claims c JOIN contracts k USING (contract_id)
  WHERE c.filing_date >= DATE '2025-06-01' AND c.filing_date > k.sign_date),
later AS (
  SELECT f.claim_id, arg_min(a.old_status, a.log_id) AS status FROM filed f JOIN audit_log a
    ON a.record_id = f.contract_id AND a.changed_at::DATE >= f.filing_date
  WHERE a.table_name = 'Contracts' AND a.action = 'UPDATE' AND a.old_status IS NOT NULL GROUP BY 1),
paid AS (SELECT claim_id, sum(amount) AS paid FROM payouts GROUP BY 1)
SELECT f.claim_id, f.contract_id, f.filing_date, coalesce(l.status, f.contract_status) AS contract_status,
       coalesce(p.paid, 0)::DECIMAL(20,2) AS paid_out
FROM filed f LEFT JOIN later l USING (claim_id) LEFT JOIN paid p USING (claim_id)
WHERE coalesce(l.status, f.contract_status) <> 'active'
