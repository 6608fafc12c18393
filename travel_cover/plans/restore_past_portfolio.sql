-- Contracts signed and claims filed by the end of 2025 with their status then:
-- the old status of the first change logged later, else the stored one.
WITH records AS (
  SELECT 'Contracts' AS table_name, contract_id AS record_id, contract_status AS stored_status FROM contracts WHERE sign_date <= DATE '2025-12-31'
  UNION ALL SELECT 'Claims', claim_id, claim_status FROM claims WHERE filing_date <= DATE '2025-12-31'),
later AS (
  SELECT table_name, record_id, arg_min(old_status, log_id) AS status FROM audit_log
  WHERE action = 'UPDATE' AND old_status IS NOT NULL AND changed_at::DATE > DATE '2025-12-31' GROUP BY 1, 2)
SELECT r.table_name, r.record_id, coalesce(l.status, r.stored_status) AS status, r.stored_status
FROM records r LEFT JOIN later l USING (table_name, record_id)
