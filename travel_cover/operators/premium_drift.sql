-- Contracts whose stored premium differs from today's price.
WITH x AS (
  SELECT k.contract_id, k.plan_id, k.sign_date, k.total_premium,
         round(pl.base_premium_per_person_per_day * t.num_travelers * (t.return_date - t.departure_date) * r.premium_multiplier, 2) AS raw
  FROM contracts k JOIN trips t USING (trip_id) JOIN plans pl USING (plan_id) JOIN regions r ON r.region_id = t.region_id
)
SELECT contract_id, plan_id, sign_date, total_premium, raw::DECIMAL(10,2) AS current_premium,
       (total_premium - raw)::DECIMAL(11,2) AS drift
FROM x WHERE raw <= 99999999.99 AND total_premium <> raw
