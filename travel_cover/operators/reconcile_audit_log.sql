-- Each rule by itself over the log rows that count.
WITH l AS (SELECT *, lag(new_status) OVER w AS previous, row_number() OVER w AS nth, count(*) OVER (PARTITION BY table_name, record_id) AS n,
                  row_number() OVER w = count(*) OVER (PARTITION BY table_name, record_id) AS is_last
           FROM audit_log WHERE record_id IS NOT NULL AND ((table_name IN ('Contracts', 'Claims') AND action = 'UPDATE')
             OR (table_name = 'Payouts' AND action = 'INSERT')) WINDOW w AS (PARTITION BY table_name, record_id ORDER BY log_id)),
     s AS (SELECT 'Contracts' AS table_name, contract_id AS record_id, contract_status AS status FROM contracts
           UNION ALL SELECT 'Claims', claim_id, claim_status FROM claims UNION ALL SELECT 'Payouts', payout_id, NULL FROM payouts)
SELECT 'PAYOUT_NOT_LOGGED' AS rule, 'Payouts' AS table_name, payout_id AS record_id, 0::BIGINT AS log_rows FROM payouts
WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.table_name = 'Payouts' AND l.record_id = payout_id)
UNION SELECT 'PAYOUT_LOGGED_AGAIN', table_name, record_id, n FROM l JOIN payouts ON payout_id = record_id WHERE table_name = 'Payouts' AND n > 1
UNION SELECT 'PAYOUT_NOTE_DIFFERS', table_name, record_id, n FROM l JOIN payouts ON payout_id = record_id
WHERE table_name = 'Payouts' AND note IS DISTINCT FROM 'ClaimID=' || claim_id || ' Amount=' || amount
UNION SELECT 'RECORD_MISSING', table_name, record_id, n FROM l ANTI JOIN s USING (table_name, record_id)
UNION SELECT 'STATUS_DIFFERS', table_name, record_id, n FROM l JOIN s USING (table_name, record_id)
WHERE table_name <> 'Payouts' AND is_last AND new_status IS DISTINCT FROM status
UNION SELECT 'CHAIN_BROKEN', table_name, record_id, n FROM l WHERE table_name <> 'Payouts' AND nth > 1 AND old_status IS DISTINCT FROM previous
