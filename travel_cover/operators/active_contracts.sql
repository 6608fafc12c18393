-- Active contracts whose customer, trip, region and plan exist.
SELECT k.contract_id, cu.full_name AS customer_name, cu.phone, t.destination, r.region_name, t.departure_date,
       t.return_date, t.num_travelers, pl.plan_name, pl.max_claims_per_year, k.total_premium, k.contract_status
FROM contracts k JOIN customers cu USING (customer_id) JOIN trips t USING (trip_id)
JOIN regions r ON r.region_id = t.region_id JOIN plans pl USING (plan_id)
WHERE k.contract_status = 'active'
