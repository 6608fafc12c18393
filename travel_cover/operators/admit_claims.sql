-- Claim requests: contract found and active, then the yearly quota, which
-- counts stored claims and earlier requests that pass every other check.
WITH n AS (
  WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS s),
  one AS (SELECT * FROM commands QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1),
  t AS (
    SELECT seq, received_at, request_date, region_id, customer_id, trip_id, plan_id, contract_id, claim_type_id,
           claim_id, confirmed,
           trim(kind, ws.s) AS kind, trim(full_name, ws.s) AS full_name, trim(date_of_birth, ws.s) AS dob_raw,
           trim(national_id, ws.s) AS national_id, trim(phone, ws.s) AS phone,
           nullif(trim(email, ws.s), '') AS email, nullif(trim(address, ws.s), '') AS address,
           trim(destination, ws.s) AS destination, trim(departure_date, ws.s) AS dep_raw,
           trim(return_date, ws.s) AS ret_raw, trim(num_travelers, ws.s) AS n_raw,
           nullif(trim(incident_description, ws.s), '') AS incident_description,
           lower(trim(result, ws.s)) AS result, trim(approved_amount, ws.s) AS amount_raw,
           nullif(trim(assessor_note, ws.s), '') AS assessor_note, lower(trim(trip_status, ws.s)) AS trip_status
    FROM one, ws
  ),
  p AS (
    SELECT *,
      CASE WHEN regexp_full_match(dob_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(dob_raw, '%Y-%m-%d')::DATE END AS date_of_birth,
      CASE WHEN regexp_full_match(dep_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(dep_raw, '%Y-%m-%d')::DATE END AS departure_date,
      CASE WHEN regexp_full_match(ret_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(ret_raw, '%Y-%m-%d')::DATE END AS return_date,
      CASE WHEN regexp_full_match(n_raw, '[+-]?[0-9]+') THEN try_cast(n_raw AS INTEGER) END AS num_travelers,
      CASE WHEN result = 'rejected' THEN 0.00::DECIMAL(10,2)
           WHEN regexp_full_match(amount_raw, '[+-]?[0-9]+([.][0-9]{1,2})?') THEN try_cast(amount_raw AS DECIMAL(10,2)) END AS approved_amount
    FROM t
  )
  SELECT seq, kind, received_at, request_date, full_name, date_of_birth, national_id, phone, email, address,
         destination, region_id, departure_date, return_date, num_travelers, customer_id, trip_id, plan_id,
         contract_id, claim_type_id, incident_description, claim_id, result, approved_amount, assessor_note,
         trip_status, confirmed,
         CASE WHEN dob_raw IS NOT NULL AND date_of_birth IS NULL THEN 'date_of_birth'
              WHEN dep_raw IS NOT NULL AND departure_date IS NULL THEN 'departure_date'
              WHEN ret_raw IS NOT NULL AND return_date IS NULL THEN 'return_date'
              WHEN n_raw IS NOT NULL AND num_travelers IS NULL THEN 'num_travelers'
              WHEN amount_raw IS NOT NULL AND approved_amount IS NULL THEN 'approved_amount' END AS parse_error
  FROM p
),
i AS (
  SELECT *, coalesce(request_date, (received_at AT TIME ZONE 'UTC')::DATE) AS request_day, CASE
    WHEN kind IS NULL OR kind NOT IN ('enroll', 'trip', 'contract', 'booking', 'claim', 'assess', 'trip_status') THEN 'BAD_KIND'
    WHEN parse_error IS NOT NULL THEN 'BAD_VALUE'
    WHEN kind = 'enroll' AND (full_name IS NULL OR date_of_birth IS NULL OR national_id IS NULL OR phone IS NULL) THEN 'MISSING_FIELD'
    WHEN kind = 'trip' AND (destination IS NULL OR region_id IS NULL OR departure_date IS NULL OR return_date IS NULL
                            OR num_travelers IS NULL) THEN 'MISSING_FIELD'
    WHEN kind = 'booking' AND (destination IS NULL OR region_id IS NULL OR departure_date IS NULL OR return_date IS NULL
                               OR num_travelers IS NULL OR customer_id IS NULL OR plan_id IS NULL) THEN 'MISSING_FIELD'
    WHEN kind = 'contract' AND (customer_id IS NULL OR trip_id IS NULL OR plan_id IS NULL) THEN 'MISSING_FIELD'
    WHEN kind = 'claim' AND (contract_id IS NULL OR claim_type_id IS NULL) THEN 'MISSING_FIELD'
    WHEN kind = 'assess' AND (claim_id IS NULL OR result IS NULL) THEN 'MISSING_FIELD'
    WHEN kind = 'trip_status' AND (trip_id IS NULL OR trip_status IS NULL) THEN 'MISSING_FIELD'
  END AS reason
  FROM n
),
u AS (SELECT * FROM i WHERE reason IS NULL),
r AS (
  SELECT u.seq, u.contract_id, u.request_day AS filing_date, k.contract_id IS NOT NULL AS found,
         k.contract_status = 'active' AS active, pl.max_claims_per_year AS quota,
         u.claim_type_id IN (SELECT claim_type_id FROM claim_types) AS type_found,
         coalesce(sc.n, 0) AS stored
  FROM u LEFT JOIN contracts k ON k.contract_id = u.contract_id LEFT JOIN plans pl ON pl.plan_id = k.plan_id
  LEFT JOIN (SELECT contract_id, year(filing_date) AS y, count(*) AS n FROM claims GROUP BY 1, 2) sc
         ON sc.contract_id = u.contract_id AND sc.y = year(u.request_day)
  WHERE u.kind = 'claim'
),
e AS (
  SELECT *, coalesce(count(*) FILTER (WHERE found AND active AND type_found) OVER (
              PARTITION BY contract_id, year(filing_date) ORDER BY seq
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier_valid
  FROM r
),
f AS (
  SELECT *, CASE WHEN NOT found THEN 'CONTRACT_NOT_FOUND' WHEN NOT active THEN 'CONTRACT_NOT_ACTIVE'
                 WHEN quota IS NOT NULL AND stored + earlier_valid >= quota THEN 'ANNUAL_LIMIT_REACHED'
                 WHEN NOT type_found THEN 'CLAIM_TYPE_NOT_FOUND' END AS why
  FROM e
)
SELECT seq, contract_id, filing_date, why IS NULL AS admitted, why AS reason FROM f
