-- Pairs of customers with equal folded name (composed, accents and case
-- removed, Đ as D, blanks squeezed), birth date and phone digits.
WITH k AS (
  SELECT customer_id, national_id, date_of_birth,
         lower(strip_accents(replace(replace(regexp_replace(trim(nfc_normalize(full_name), ' \t\n\r'), '\s+', ' ', 'g'), 'Đ', 'D'), 'đ', 'd'))) AS name_key,
         regexp_replace(phone, '[^0-9]', '', 'g') AS phone_key
  FROM customers
)
SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b, a.national_id AS national_id_a, b.national_id AS national_id_b
FROM k a JOIN k b ON a.name_key = b.name_key AND a.date_of_birth = b.date_of_birth AND a.phone_key = b.phone_key
WHERE a.customer_id < b.customer_id
