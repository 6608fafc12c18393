-- Premium of every contract once, against payouts on claims of stored contracts.
SELECT (SELECT sum(total_premium) FROM contracts)::DECIMAL(20,2) AS total_premium,
       coalesce((SELECT sum(p.amount) FROM payouts p JOIN claims c USING (claim_id) JOIN contracts k USING (contract_id)), 0)::DECIMAL(20,2) AS total_payouts,
       ((SELECT sum(total_premium) FROM contracts)
        - coalesce((SELECT sum(p.amount) FROM payouts p JOIN claims c USING (claim_id) JOIN contracts k USING (contract_id)), 0))::DECIMAL(21,2) AS net
