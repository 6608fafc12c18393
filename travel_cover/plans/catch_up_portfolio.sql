-- What brings the portfolio up to 2026-05-01: changed trips, contracts and claims, and new payouts.
WITH t AS (
  SELECT trip_id, trip_status AS old_status,
         CASE WHEN trip_status NOT IN ('upcoming', 'ongoing') THEN trip_status
              WHEN return_date < DATE '2026-05-01' THEN 'completed'
              WHEN departure_date <= DATE '2026-05-01' THEN 'ongoing' ELSE 'upcoming' END AS new_status
  FROM trips
),
a AS (SELECT * FROM assessments QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY assessment_id) = 1),
c AS (
  SELECT claim_id, claim_status AS old_status, result, approved_amount,
         CASE WHEN claim_status IN ('pending', 'under_review') AND NOT coalesce(result = 'approved' AND approved_amount = 0, false)
              THEN coalesce(result, claim_status) ELSE claim_status END AS new_status
  FROM claims LEFT JOIN a USING (claim_id)
),
due AS (SELECT claim_id, approved_amount FROM c
        WHERE new_status = 'approved' AND result = 'approved' AND approved_amount > 0 AND claim_id NOT IN (SELECT claim_id FROM payouts))
SELECT 'trips' AS table_name, trip_id AS record_id, old_status, new_status, NULL::DECIMAL(10,2) AS amount FROM t WHERE old_status <> new_status
UNION ALL
SELECT 'contracts', contract_id, contract_status, CASE new_status WHEN 'completed' THEN 'expired' ELSE 'cancelled' END, NULL
FROM contracts JOIN t USING (trip_id) WHERE contract_status = 'active' AND new_status IN ('completed', 'cancelled')
UNION ALL
SELECT 'claims', claim_id, old_status, new_status, NULL FROM c WHERE old_status <> new_status
UNION ALL
SELECT 'payouts', (SELECT coalesce(max(payout_id), 0) FROM payouts) + row_number() OVER (ORDER BY claim_id), NULL, 'created', approved_amount FROM due
