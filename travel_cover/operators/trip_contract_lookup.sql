-- Trips named by contract and trip-status requests, with status and contract.
WITH ids AS (SELECT DISTINCT trip_id FROM commands WHERE kind IN ('contract', 'trip_status') AND trip_id IS NOT NULL)
SELECT ids.trip_id, t.trip_status, k.contract_id, k.contract_status
FROM ids LEFT JOIN trips t USING (trip_id) LEFT JOIN contracts k ON k.trip_id = ids.trip_id
