-- Every two claims of one person compared: same type, different contracts, trips that overlap, filed within 7 days.
WITH k AS (
  SELECT DISTINCT customer_id, date_of_birth,
         lower(strip_accents(replace(replace(regexp_replace(trim(nfc_normalize(full_name), ' ' || chr(9) || chr(10) || chr(13)), '\s+', ' ', 'g'), 'Đ', 'D'), 'đ', 'd'))) AS name_key,
         regexp_replace(phone, '[^0-9]', '', 'g') AS phone_key
  FROM customers
),
people AS (SELECT a.customer_id, coalesce(min(b.customer_id), a.customer_id) AS person_id
           FROM k a LEFT JOIN k b USING (name_key, date_of_birth, phone_key) GROUP BY a.customer_id),
c AS (SELECT cl.claim_id, cl.contract_id, cl.claim_type_id, cl.filing_date, person_id, departure_date, return_date,
             (SELECT coalesce(sum(amount), 0) FROM payouts y WHERE y.claim_id = cl.claim_id) AS paid
      FROM claims cl JOIN contracts USING (contract_id) JOIN people USING (customer_id) JOIN trips USING (trip_id)
      WHERE return_date >= departure_date)
SELECT a.claim_id, a.person_id, count(*) AS matching_claims, sum(b.paid)::DECIMAL(20,2) AS matching_paid
FROM c a JOIN c b ON a.person_id = b.person_id AND a.claim_type_id = b.claim_type_id AND a.contract_id <> b.contract_id
 AND abs(a.filing_date - b.filing_date) <= 7 AND a.departure_date <= b.return_date AND b.departure_date <= a.return_date
GROUP BY ALL
