-- Upcoming or ongoing trips whose status contradicts their dates on 2026-05-01.
WITH x AS (
  SELECT trip_id, trip_status, departure_date, return_date,
         CASE WHEN return_date < DATE '2026-05-01' THEN 'completed'
              WHEN departure_date <= DATE '2026-05-01' AND DATE '2026-05-01' <= return_date THEN 'ongoing'
              ELSE 'upcoming' END AS expected_status
  FROM trips WHERE trip_status IN ('upcoming', 'ongoing')
)
SELECT trip_id, trip_status, expected_status, departure_date, return_date FROM x WHERE trip_status <> expected_status
