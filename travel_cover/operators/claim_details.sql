-- Full record of each claim whose contract, customer, trip and type exist.
SELECT c.claim_id, c.filing_date, c.claim_status, c.incident_description, ct.type_name AS claim_type,
       ct.coverage_percentage, ct.max_coverage_amount, cu.full_name AS customer_name, t.destination,
       a.result AS assessment_result, a.approved_amount, a.assessor_note,
       p.amount AS payout_amount, p.payout_date, p.payment_method
FROM claims c JOIN contracts k USING (contract_id) JOIN customers cu ON cu.customer_id = k.customer_id
JOIN trips t ON t.trip_id = k.trip_id JOIN claim_types ct USING (claim_type_id)
LEFT JOIN assessments a ON a.claim_id = c.claim_id LEFT JOIN payouts p ON p.claim_id = c.claim_id
