-- Every covered day by itself: a contract's earnings of a day are the growth of its rounded total.
WITH c AS (SELECT row_number() OVER () AS r, (total_premium * 100)::HUGEINT AS cents, departure_date AS d, return_date - departure_date AS n
           FROM contracts JOIN trips USING (trip_id) WHERE return_date > departure_date),
     days AS (SELECT r, cents, n, d, unnest(range(1, n + 1)) AS k FROM c)
SELECT year(d + (k - 1)::INTEGER)::INTEGER AS cover_year, month(d + (k - 1)::INTEGER)::INTEGER AS cover_month,
       count(DISTINCT r) AS contracts,
       (coalesce(sum((2 * cents * k + n) // (2 * n) - (2 * cents * (k - 1) + n) // (2 * n)), 0)::DECIMAL(20,0) / 100)::DECIMAL(20,2) AS earned_premium
FROM days GROUP BY 1, 2
