-- Open claims with contract, customer, trip and type, ranked oldest first.
SELECT c.claim_id, c.filing_date, cu.full_name AS customer_name, cu.phone, t.destination, ct.type_name AS claim_type,
       ct.coverage_percentage, ct.max_coverage_amount, c.incident_description, c.claim_status,
       row_number() OVER (ORDER BY c.filing_date, c.claim_id)::BIGINT AS position
FROM claims c JOIN contracts k USING (contract_id) JOIN customers cu ON cu.customer_id = k.customer_id
JOIN trips t ON t.trip_id = k.trip_id JOIN claim_types ct USING (claim_type_id)
WHERE c.claim_status IN ('pending', 'under_review')
