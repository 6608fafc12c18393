-- Payouts above their claim type's cap.
SELECT p.payout_id, p.claim_id, c.claim_type_id, p.amount, ct.max_coverage_amount,
       (p.amount - ct.max_coverage_amount)::DECIMAL(11,2) AS excess
FROM payouts p JOIN claims c USING (claim_id) JOIN claim_types ct USING (claim_type_id)
WHERE p.amount > ct.max_coverage_amount
