-- Customers with equal folded name (composed, accents and case removed, Đ as D,
-- blanks squeezed), birth date and phone digits; the smallest id is kept.
WITH k AS (
  SELECT DISTINCT customer_id, date_of_birth,
         lower(strip_accents(replace(replace(regexp_replace(trim(nfc_normalize(full_name), ' ' || chr(9) || chr(10) || chr(13)), '\s+', ' ', 'g'), 'Đ', 'D'), 'đ', 'd'))) AS name_key,
         regexp_replace(phone, '[^0-9]', '', 'g') AS phone_key
  FROM customers
),
g AS (SELECT name_key, date_of_birth, phone_key, min(customer_id) AS kept, count(*) AS n FROM k GROUP BY ALL HAVING n > 1),
m AS (SELECT customer_id, min(kept) AS kept_customer_id, max(n) AS group_size FROM k JOIN g USING (name_key, date_of_birth, phone_key) GROUP BY 1)
SELECT m.*, (SELECT count(*) FROM contracts c WHERE c.customer_id = m.customer_id) AS contracts FROM m
