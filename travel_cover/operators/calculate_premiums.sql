-- Today's price of every stored contract's plan and trip, half up to cents.
WITH x AS (
  SELECT k.contract_id, k.plan_id, k.trip_id, (t.return_date - t.departure_date)::INTEGER AS days,
         round(pl.base_premium_per_person_per_day * t.num_travelers * (t.return_date - t.departure_date) * r.premium_multiplier, 2) AS raw
  FROM contracts k LEFT JOIN trips t USING (trip_id) LEFT JOIN plans pl USING (plan_id)
  LEFT JOIN regions r ON r.region_id = t.region_id
)
SELECT contract_id, plan_id, trip_id, days,
       CASE WHEN raw <= 99999999.99 THEN raw::DECIMAL(10,2) END AS premium,
       coalesce(raw > 99999999.99, false) AS out_of_range
FROM x
