-- Stored rows breaking a NOT NULL, domain, CHECK or length rule, one row per
-- broken rule (an empty text is not null; null values break no other rule).
SELECT 'regions' AS table_name, region_id::BIGINT AS row_id, 'NOT_NULL:region_id' AS rule FROM regions WHERE region_id IS NULL
UNION ALL
SELECT 'regions' AS table_name, region_id::BIGINT AS row_id, 'NOT_NULL:region_name' AS rule FROM regions WHERE region_name IS NULL
UNION ALL
SELECT 'regions' AS table_name, region_id::BIGINT AS row_id, 'NOT_NULL:premium_multiplier' AS rule FROM regions WHERE premium_multiplier IS NULL
UNION ALL
SELECT 'regions', region_id, 'CHECK:premium_multiplier' FROM regions WHERE premium_multiplier <= 0
UNION ALL
SELECT 'regions', region_id, 'LENGTH:region_name' FROM regions WHERE length(region_name) > 100
UNION ALL
SELECT 'plans' AS table_name, plan_id::BIGINT AS row_id, 'NOT_NULL:plan_id' AS rule FROM plans WHERE plan_id IS NULL
UNION ALL
SELECT 'plans' AS table_name, plan_id::BIGINT AS row_id, 'NOT_NULL:plan_name' AS rule FROM plans WHERE plan_name IS NULL
UNION ALL
SELECT 'plans' AS table_name, plan_id::BIGINT AS row_id, 'NOT_NULL:base_premium_per_person_per_day' AS rule FROM plans WHERE base_premium_per_person_per_day IS NULL
UNION ALL
SELECT 'plans' AS table_name, plan_id::BIGINT AS row_id, 'NOT_NULL:max_claims_per_year' AS rule FROM plans WHERE max_claims_per_year IS NULL
UNION ALL
SELECT 'plans' AS table_name, plan_id::BIGINT AS row_id, 'NOT_NULL:is_active' AS rule FROM plans WHERE is_active IS NULL
UNION ALL
SELECT 'plans', plan_id, 'CHECK:base_premium_per_person_per_day' FROM plans WHERE base_premium_per_person_per_day <= 0
UNION ALL
SELECT 'plans', plan_id, 'CHECK:max_claims_per_year' FROM plans WHERE max_claims_per_year < 1
UNION ALL
SELECT 'plans', plan_id, 'LENGTH:plan_name' FROM plans WHERE length(plan_name) > 100
UNION ALL
SELECT 'claim_types' AS table_name, claim_type_id::BIGINT AS row_id, 'NOT_NULL:claim_type_id' AS rule FROM claim_types WHERE claim_type_id IS NULL
UNION ALL
SELECT 'claim_types' AS table_name, claim_type_id::BIGINT AS row_id, 'NOT_NULL:type_name' AS rule FROM claim_types WHERE type_name IS NULL
UNION ALL
SELECT 'claim_types' AS table_name, claim_type_id::BIGINT AS row_id, 'NOT_NULL:coverage_percentage' AS rule FROM claim_types WHERE coverage_percentage IS NULL
UNION ALL
SELECT 'claim_types' AS table_name, claim_type_id::BIGINT AS row_id, 'NOT_NULL:max_coverage_amount' AS rule FROM claim_types WHERE max_coverage_amount IS NULL
UNION ALL
SELECT 'claim_types', claim_type_id, 'CHECK:coverage_percentage' FROM claim_types WHERE coverage_percentage < 0 OR coverage_percentage > 100
UNION ALL
SELECT 'claim_types', claim_type_id, 'CHECK:max_coverage_amount' FROM claim_types WHERE max_coverage_amount <= 0
UNION ALL
SELECT 'claim_types', claim_type_id, 'LENGTH:type_name' FROM claim_types WHERE length(type_name) > 100
UNION ALL
SELECT 'customers' AS table_name, customer_id::BIGINT AS row_id, 'NOT_NULL:customer_id' AS rule FROM customers WHERE customer_id IS NULL
UNION ALL
SELECT 'customers' AS table_name, customer_id::BIGINT AS row_id, 'NOT_NULL:full_name' AS rule FROM customers WHERE full_name IS NULL
UNION ALL
SELECT 'customers' AS table_name, customer_id::BIGINT AS row_id, 'NOT_NULL:date_of_birth' AS rule FROM customers WHERE date_of_birth IS NULL
UNION ALL
SELECT 'customers' AS table_name, customer_id::BIGINT AS row_id, 'NOT_NULL:national_id' AS rule FROM customers WHERE national_id IS NULL
UNION ALL
SELECT 'customers' AS table_name, customer_id::BIGINT AS row_id, 'NOT_NULL:phone' AS rule FROM customers WHERE phone IS NULL
UNION ALL
SELECT 'customers', customer_id, 'LENGTH:full_name' FROM customers WHERE length(full_name) > 100
UNION ALL
SELECT 'customers', customer_id, 'LENGTH:national_id' FROM customers WHERE length(national_id) > 20
UNION ALL
SELECT 'customers', customer_id, 'LENGTH:phone' FROM customers WHERE length(phone) > 15
UNION ALL
SELECT 'customers', customer_id, 'LENGTH:email' FROM customers WHERE length(email) > 100
UNION ALL
SELECT 'trips' AS table_name, trip_id::BIGINT AS row_id, 'NOT_NULL:trip_id' AS rule FROM trips WHERE trip_id IS NULL
UNION ALL
SELECT 'trips' AS table_name, trip_id::BIGINT AS row_id, 'NOT_NULL:destination' AS rule FROM trips WHERE destination IS NULL
UNION ALL
SELECT 'trips' AS table_name, trip_id::BIGINT AS row_id, 'NOT_NULL:region_id' AS rule FROM trips WHERE region_id IS NULL
UNION ALL
SELECT 'trips' AS table_name, trip_id::BIGINT AS row_id, 'NOT_NULL:departure_date' AS rule FROM trips WHERE departure_date IS NULL
UNION ALL
SELECT 'trips' AS table_name, trip_id::BIGINT AS row_id, 'NOT_NULL:return_date' AS rule FROM trips WHERE return_date IS NULL
UNION ALL
SELECT 'trips' AS table_name, trip_id::BIGINT AS row_id, 'NOT_NULL:num_travelers' AS rule FROM trips WHERE num_travelers IS NULL
UNION ALL
SELECT 'trips' AS table_name, trip_id::BIGINT AS row_id, 'NOT_NULL:trip_status' AS rule FROM trips WHERE trip_status IS NULL
UNION ALL
SELECT 'trips', trip_id, 'DOMAIN:trip_status' FROM trips WHERE trip_status NOT IN ('upcoming', 'ongoing', 'completed', 'cancelled')
UNION ALL
SELECT 'trips', trip_id, 'CHECK:num_travelers' FROM trips WHERE num_travelers < 1
UNION ALL
SELECT 'trips', trip_id, 'CHECK:return_date' FROM trips WHERE return_date <= departure_date
UNION ALL
SELECT 'trips', trip_id, 'LENGTH:destination' FROM trips WHERE length(destination) > 200
UNION ALL
SELECT 'contracts' AS table_name, contract_id::BIGINT AS row_id, 'NOT_NULL:contract_id' AS rule FROM contracts WHERE contract_id IS NULL
UNION ALL
SELECT 'contracts' AS table_name, contract_id::BIGINT AS row_id, 'NOT_NULL:customer_id' AS rule FROM contracts WHERE customer_id IS NULL
UNION ALL
SELECT 'contracts' AS table_name, contract_id::BIGINT AS row_id, 'NOT_NULL:trip_id' AS rule FROM contracts WHERE trip_id IS NULL
UNION ALL
SELECT 'contracts' AS table_name, contract_id::BIGINT AS row_id, 'NOT_NULL:plan_id' AS rule FROM contracts WHERE plan_id IS NULL
UNION ALL
SELECT 'contracts' AS table_name, contract_id::BIGINT AS row_id, 'NOT_NULL:sign_date' AS rule FROM contracts WHERE sign_date IS NULL
UNION ALL
SELECT 'contracts' AS table_name, contract_id::BIGINT AS row_id, 'NOT_NULL:total_premium' AS rule FROM contracts WHERE total_premium IS NULL
UNION ALL
SELECT 'contracts' AS table_name, contract_id::BIGINT AS row_id, 'NOT_NULL:contract_status' AS rule FROM contracts WHERE contract_status IS NULL
UNION ALL
SELECT 'contracts', contract_id, 'DOMAIN:contract_status' FROM contracts WHERE contract_status NOT IN ('active', 'expired', 'cancelled')
UNION ALL
SELECT 'contracts', contract_id, 'CHECK:total_premium' FROM contracts WHERE total_premium <= 0
UNION ALL
SELECT 'claims' AS table_name, claim_id::BIGINT AS row_id, 'NOT_NULL:claim_id' AS rule FROM claims WHERE claim_id IS NULL
UNION ALL
SELECT 'claims' AS table_name, claim_id::BIGINT AS row_id, 'NOT_NULL:contract_id' AS rule FROM claims WHERE contract_id IS NULL
UNION ALL
SELECT 'claims' AS table_name, claim_id::BIGINT AS row_id, 'NOT_NULL:claim_type_id' AS rule FROM claims WHERE claim_type_id IS NULL
UNION ALL
SELECT 'claims' AS table_name, claim_id::BIGINT AS row_id, 'NOT_NULL:filing_date' AS rule FROM claims WHERE filing_date IS NULL
UNION ALL
SELECT 'claims' AS table_name, claim_id::BIGINT AS row_id, 'NOT_NULL:claim_status' AS rule FROM claims WHERE claim_status IS NULL
UNION ALL
SELECT 'claims', claim_id, 'DOMAIN:claim_status' FROM claims WHERE claim_status NOT IN ('pending', 'under_review', 'approved', 'rejected')
UNION ALL
SELECT 'assessments' AS table_name, assessment_id::BIGINT AS row_id, 'NOT_NULL:assessment_id' AS rule FROM assessments WHERE assessment_id IS NULL
UNION ALL
SELECT 'assessments' AS table_name, assessment_id::BIGINT AS row_id, 'NOT_NULL:claim_id' AS rule FROM assessments WHERE claim_id IS NULL
UNION ALL
SELECT 'assessments' AS table_name, assessment_id::BIGINT AS row_id, 'NOT_NULL:assessment_date' AS rule FROM assessments WHERE assessment_date IS NULL
UNION ALL
SELECT 'assessments' AS table_name, assessment_id::BIGINT AS row_id, 'NOT_NULL:result' AS rule FROM assessments WHERE result IS NULL
UNION ALL
SELECT 'assessments' AS table_name, assessment_id::BIGINT AS row_id, 'NOT_NULL:approved_amount' AS rule FROM assessments WHERE approved_amount IS NULL
UNION ALL
SELECT 'assessments', assessment_id, 'DOMAIN:result' FROM assessments WHERE result NOT IN ('approved', 'rejected')
UNION ALL
SELECT 'assessments', assessment_id, 'CHECK:approved_amount' FROM assessments WHERE approved_amount < 0
UNION ALL
SELECT 'payouts' AS table_name, payout_id::BIGINT AS row_id, 'NOT_NULL:payout_id' AS rule FROM payouts WHERE payout_id IS NULL
UNION ALL
SELECT 'payouts' AS table_name, payout_id::BIGINT AS row_id, 'NOT_NULL:claim_id' AS rule FROM payouts WHERE claim_id IS NULL
UNION ALL
SELECT 'payouts' AS table_name, payout_id::BIGINT AS row_id, 'NOT_NULL:amount' AS rule FROM payouts WHERE amount IS NULL
UNION ALL
SELECT 'payouts' AS table_name, payout_id::BIGINT AS row_id, 'NOT_NULL:payout_date' AS rule FROM payouts WHERE payout_date IS NULL
UNION ALL
SELECT 'payouts' AS table_name, payout_id::BIGINT AS row_id, 'NOT_NULL:payment_method' AS rule FROM payouts WHERE payment_method IS NULL
UNION ALL
SELECT 'payouts', payout_id, 'DOMAIN:payment_method' FROM payouts WHERE payment_method NOT IN ('bank_transfer', 'cash', 'e_wallet')
UNION ALL
SELECT 'payouts', payout_id, 'CHECK:amount' FROM payouts WHERE amount <= 0
UNION ALL
SELECT 'audit_log' AS table_name, log_id::BIGINT AS row_id, 'NOT_NULL:log_id' AS rule FROM audit_log WHERE log_id IS NULL
UNION ALL
SELECT 'audit_log' AS table_name, log_id::BIGINT AS row_id, 'NOT_NULL:table_name' AS rule FROM audit_log WHERE table_name IS NULL
UNION ALL
SELECT 'audit_log' AS table_name, log_id::BIGINT AS row_id, 'NOT_NULL:action' AS rule FROM audit_log WHERE action IS NULL
UNION ALL
SELECT 'audit_log' AS table_name, log_id::BIGINT AS row_id, 'NOT_NULL:record_id' AS rule FROM audit_log WHERE record_id IS NULL
UNION ALL
SELECT 'audit_log' AS table_name, log_id::BIGINT AS row_id, 'NOT_NULL:db_user' AS rule FROM audit_log WHERE db_user IS NULL
UNION ALL
SELECT 'audit_log' AS table_name, log_id::BIGINT AS row_id, 'NOT_NULL:changed_at' AS rule FROM audit_log WHERE changed_at IS NULL
UNION ALL
SELECT 'audit_log', log_id, 'DOMAIN:action' FROM audit_log WHERE action NOT IN ('INSERT', 'UPDATE', 'DELETE')
UNION ALL
SELECT 'audit_log', log_id, 'LENGTH:table_name' FROM audit_log WHERE length(table_name) > 50
UNION ALL
SELECT 'audit_log', log_id, 'LENGTH:db_user' FROM audit_log WHERE length(db_user) > 100
UNION ALL
SELECT 'audit_log', log_id, 'LENGTH:old_status' FROM audit_log WHERE length(old_status) > 50
UNION ALL
SELECT 'audit_log', log_id, 'LENGTH:new_status' FROM audit_log WHERE length(new_status) > 50
UNION ALL
SELECT 'audit_log', log_id, 'LENGTH:note' FROM audit_log WHERE length(note) > 255
