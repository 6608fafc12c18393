-- Active contracts returning in each of the 13 weeks from 2026-05-01.
WITH r AS (
  SELECT (floor((t.return_date - DATE '2026-05-01') / 7) + 1)::INTEGER AS week, k.total_premium
  FROM contracts k JOIN trips t USING (trip_id)
  WHERE k.contract_status = 'active' AND t.return_date BETWEEN DATE '2026-05-01' AND DATE '2026-05-01' + 90
)
SELECT week, (DATE '2026-05-01' + (week - 1) * 7)::DATE AS week_start, count(*)::BIGINT AS contracts,
       sum(total_premium)::DECIMAL(20,2) AS premium
FROM r GROUP BY week
