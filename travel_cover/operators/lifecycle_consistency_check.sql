-- Stored rows whose lifecycle state contradicts related rows.
SELECT DISTINCT * FROM (
  SELECT 'CLAIM_DECIDED_NO_ASSESSMENT' AS rule, 'claims' AS table_name, c.claim_id AS record_id
  FROM claims c WHERE c.claim_status IN ('approved', 'rejected')
    AND NOT EXISTS (SELECT 1 FROM assessments a WHERE a.claim_id = c.claim_id)
  UNION ALL
  SELECT 'CLAIM_OPEN_ASSESSED', 'claims', c.claim_id
  FROM claims c WHERE c.claim_status IN ('pending', 'under_review')
    AND EXISTS (SELECT 1 FROM assessments a WHERE a.claim_id = c.claim_id)
  UNION ALL
  SELECT 'RESULT_MISMATCH', 'claims', c.claim_id
  FROM claims c JOIN assessments a ON a.claim_id = c.claim_id
  WHERE c.claim_status IN ('approved', 'rejected') AND a.result <> c.claim_status
  UNION ALL
  SELECT 'CLAIM_BEFORE_SIGNING', 'claims', c.claim_id
  FROM claims c JOIN contracts k ON k.contract_id = c.contract_id WHERE c.filing_date < k.sign_date
  UNION ALL
  SELECT 'APPROVAL_WITHOUT_PAYOUT', 'assessments', a.assessment_id
  FROM assessments a WHERE a.result = 'approved' AND a.approved_amount > 0
    AND NOT EXISTS (SELECT 1 FROM payouts p WHERE p.claim_id = a.claim_id)
  UNION ALL
  SELECT 'PAYOUT_WITHOUT_APPROVAL', 'payouts', p.payout_id
  FROM payouts p JOIN claims c ON c.claim_id = p.claim_id
  WHERE NOT EXISTS (SELECT 1 FROM assessments a WHERE a.claim_id = p.claim_id AND a.result = 'approved')
  UNION ALL
  SELECT 'PAYOUT_AMOUNT_DIFFERS', 'payouts', p.payout_id
  FROM payouts p JOIN claims c ON c.claim_id = p.claim_id
  JOIN assessments a ON a.claim_id = p.claim_id AND a.result = 'approved'
  WHERE a.approved_amount <> p.amount
  UNION ALL
  SELECT 'CONTRACT_OPEN_ON_CLOSED_TRIP', 'contracts', k.contract_id
  FROM contracts k JOIN trips t ON t.trip_id = k.trip_id
  WHERE k.contract_status = 'active' AND t.trip_status IN ('completed', 'cancelled')
)
