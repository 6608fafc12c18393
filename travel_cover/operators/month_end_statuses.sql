-- A record's status at a month end: the old status of its first later change, else the stored one.
WITH ends AS (SELECT last_day(m)::DATE AS month_end FROM range(DATE '2025-06-01', DATE '2026-05-01', INTERVAL 1 MONTH) t(m)),
     records AS (SELECT 'Contracts' AS table_name, contract_id AS id, sign_date AS since, contract_status AS stored FROM contracts
                 UNION ALL SELECT 'Claims', claim_id, filing_date, claim_status FROM claims),
     later AS (SELECT month_end, table_name, record_id AS id, arg_min(old_status, log_id) AS status FROM ends JOIN audit_log
               ON changed_at::DATE > month_end WHERE action = 'UPDATE' AND old_status IS NOT NULL GROUP BY ALL)
SELECT e.month_end, r.table_name, coalesce(l.status, r.stored) AS status, count(*) AS records
FROM ends e JOIN records r ON r.since <= e.month_end
LEFT JOIN later l ON l.month_end = e.month_end AND l.table_name = r.table_name AND l.id = r.id GROUP BY ALL
