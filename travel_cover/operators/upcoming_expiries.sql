-- Active contracts returning from 2026-05-01 to 30 days later, soonest first.
SELECT k.contract_id, cu.full_name, cu.phone, t.destination, t.return_date,
       (t.return_date - DATE '2026-05-01')::INTEGER AS days_until_expiry, pl.plan_name,
       row_number() OVER (ORDER BY t.return_date, k.contract_id)::BIGINT AS position
FROM contracts k JOIN customers cu USING (customer_id) JOIN trips t USING (trip_id) JOIN plans pl USING (plan_id)
WHERE k.contract_status = 'active' AND t.return_date BETWEEN DATE '2026-05-01' AND DATE '2026-05-31'
