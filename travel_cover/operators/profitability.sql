-- Premium summed over contract-claim pairs (a contract without claims once),
-- payouts reached through those claims, and net.
SELECT sum(k.total_premium)::DECIMAL(20,2) AS total_premium, coalesce(sum(p.amount), 0)::DECIMAL(20,2) AS total_payouts,
       (sum(k.total_premium) - coalesce(sum(p.amount), 0))::DECIMAL(21,2) AS net
FROM contracts k LEFT JOIN claims c USING (contract_id) LEFT JOIN payouts p ON p.claim_id = c.claim_id
