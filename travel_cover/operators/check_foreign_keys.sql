-- Rows whose non-null reference matches no parent.
SELECT 'trips' AS table_name, trip_id AS row_id, 'region_id' AS fk_column, region_id AS missing_id FROM trips
  WHERE region_id IS NOT NULL AND region_id NOT IN (SELECT region_id FROM regions WHERE region_id IS NOT NULL)
UNION ALL SELECT 'contracts', contract_id, 'customer_id', customer_id FROM contracts
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'contracts', contract_id, 'trip_id', trip_id FROM contracts
  WHERE trip_id IS NOT NULL AND trip_id NOT IN (SELECT trip_id FROM trips WHERE trip_id IS NOT NULL)
UNION ALL SELECT 'contracts', contract_id, 'plan_id', plan_id FROM contracts
  WHERE plan_id IS NOT NULL AND plan_id NOT IN (SELECT plan_id FROM plans WHERE plan_id IS NOT NULL)
UNION ALL SELECT 'claims', claim_id, 'contract_id', contract_id FROM claims
  WHERE contract_id IS NOT NULL AND contract_id NOT IN (SELECT contract_id FROM contracts WHERE contract_id IS NOT NULL)
UNION ALL SELECT 'claims', claim_id, 'claim_type_id', claim_type_id FROM claims
  WHERE claim_type_id IS NOT NULL AND claim_type_id NOT IN (SELECT claim_type_id FROM claim_types WHERE claim_type_id IS NOT NULL)
UNION ALL SELECT 'assessments', assessment_id, 'claim_id', claim_id FROM assessments
  WHERE claim_id IS NOT NULL AND claim_id NOT IN (SELECT claim_id FROM claims WHERE claim_id IS NOT NULL)
UNION ALL SELECT 'payouts', payout_id, 'claim_id', claim_id FROM payouts
  WHERE claim_id IS NOT NULL AND claim_id NOT IN (SELECT claim_id FROM claims WHERE claim_id IS NOT NULL)
