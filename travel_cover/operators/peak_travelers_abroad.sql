-- Every day of every insured trip, summed per region.
WITH t AS (SELECT region_id, num_travelers, unnest(range(departure_date, return_date + 1, INTERVAL 1 DAY))::DATE AS day FROM trips
           WHERE trip_status IS DISTINCT FROM 'cancelled' AND num_travelers >= 1 AND return_date >= departure_date
             AND trip_id IN (SELECT trip_id FROM contracts WHERE contract_status IS DISTINCT FROM 'cancelled')),
     days AS (SELECT region_id, day, sum(num_travelers) AS n, count(*) AS trips FROM t GROUP BY ALL),
     peaks AS (SELECT * FROM days QUALIFY row_number() OVER (PARTITION BY region_id ORDER BY n DESC, day) = 1)
SELECT region_id, region_name, coalesce(n, 0)::BIGINT AS peak_travelers, day AS peak_day, coalesce(trips, 0)::BIGINT AS trips
FROM regions LEFT JOIN peaks USING (region_id)
