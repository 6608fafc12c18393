-- Stored claims named by assessment requests, with their payout if any.
WITH ids AS (SELECT DISTINCT claim_id FROM commands WHERE kind = 'assess' AND claim_id IS NOT NULL)
SELECT c.claim_id, c.claim_status, p.payout_id, p.amount, p.payout_date, p.payment_method
FROM claims c JOIN ids USING (claim_id) LEFT JOIN payouts p ON p.claim_id = c.claim_id
