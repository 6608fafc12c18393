-- The record view of every claim named by assessment requests: one row per
-- field of its full record, values as text and 'None' for null.
WITH d AS (
  SELECT c.claim_id, c.filing_date, c.claim_status, c.incident_description, ct.type_name AS claim_type,
         ct.coverage_percentage, ct.max_coverage_amount, cu.full_name AS customer_name, t.destination,
         a.result AS assessment_result, a.approved_amount, a.assessor_note,
         p.amount AS payout_amount, p.payout_date, p.payment_method
  FROM claims c JOIN contracts k USING (contract_id) JOIN customers cu ON cu.customer_id = k.customer_id
  JOIN trips t ON t.trip_id = k.trip_id JOIN claim_types ct USING (claim_type_id)
  LEFT JOIN assessments a ON a.claim_id = c.claim_id LEFT JOIN payouts p ON p.claim_id = c.claim_id
  WHERE c.claim_id IN (SELECT claim_id FROM commands WHERE kind = 'assess' AND claim_id IS NOT NULL)
)
SELECT claim_id, 'claim_id' AS field, coalesce(CAST(claim_id AS VARCHAR), 'None') AS value FROM d
UNION ALL
SELECT claim_id, 'filing_date' AS field, coalesce(strftime(filing_date, '%Y-%m-%d'), 'None') AS value FROM d
UNION ALL
SELECT claim_id, 'claim_status' AS field, coalesce(CAST(claim_status AS VARCHAR), 'None') AS value FROM d
UNION ALL
SELECT claim_id, 'incident_description' AS field, coalesce(CAST(incident_description AS VARCHAR), 'None') AS value FROM d
UNION ALL
SELECT claim_id, 'claim_type' AS field, coalesce(CAST(claim_type AS VARCHAR), 'None') AS value FROM d
UNION ALL
SELECT claim_id, 'coverage_percentage' AS field, coalesce(CAST(coverage_percentage AS VARCHAR), 'None') AS value FROM d
UNION ALL
SELECT claim_id, 'max_coverage_amount' AS field, coalesce(CAST(max_coverage_amount AS VARCHAR), 'None') AS value FROM d
UNION ALL
SELECT claim_id, 'customer_name' AS field, coalesce(CAST(customer_name AS VARCHAR), 'None') AS value FROM d
UNION ALL
SELECT claim_id, 'destination' AS field, coalesce(CAST(destination AS VARCHAR), 'None') AS value FROM d
UNION ALL
SELECT claim_id, 'assessment_result' AS field, coalesce(CAST(assessment_result AS VARCHAR), 'None') AS value FROM d
UNION ALL
SELECT claim_id, 'approved_amount' AS field, coalesce(CAST(approved_amount AS VARCHAR), 'None') AS value FROM d
UNION ALL
SELECT claim_id, 'assessor_note' AS field, coalesce(CAST(assessor_note AS VARCHAR), 'None') AS value FROM d
UNION ALL
SELECT claim_id, 'payout_amount' AS field, coalesce(CAST(payout_amount AS VARCHAR), 'None') AS value FROM d
UNION ALL
SELECT claim_id, 'payout_date' AS field, coalesce(strftime(payout_date, '%Y-%m-%d'), 'None') AS value FROM d
UNION ALL
SELECT claim_id, 'payment_method' AS field, coalesce(CAST(payment_method AS VARCHAR), 'None') AS value FROM d
