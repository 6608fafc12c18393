-- Active contracts, open claims (both with existing related rows), and the
-- premium and paid out over every summarised contract.
WITH pay AS (SELECT c.contract_id, sum(p.amount) AS paid FROM payouts p JOIN claims c USING (claim_id) GROUP BY 1),
summ AS (SELECT k.total_premium, coalesce(pay.paid, 0) AS paid
         FROM contracts k JOIN customers cu USING (customer_id) JOIN trips t USING (trip_id) JOIN plans pl USING (plan_id)
         LEFT JOIN pay USING (contract_id))
SELECT
  (SELECT count(*) FROM contracts k JOIN customers cu USING (customer_id) JOIN trips t USING (trip_id)
     JOIN regions r ON r.region_id = t.region_id JOIN plans pl USING (plan_id) WHERE k.contract_status = 'active')::BIGINT AS active_contracts,
  (SELECT count(*) FROM claims c JOIN contracts k USING (contract_id) JOIN customers cu ON cu.customer_id = k.customer_id
     JOIN trips t ON t.trip_id = k.trip_id JOIN claim_types ct USING (claim_type_id)
     WHERE c.claim_status IN ('pending', 'under_review'))::BIGINT AS pending_claims,
  (SELECT coalesce(sum(total_premium), 0) FROM summ)::DECIMAL(20,2) AS premium_collected,
  (SELECT coalesce(sum(paid), 0) FROM summ)::DECIMAL(20,2) AS total_paid_out
