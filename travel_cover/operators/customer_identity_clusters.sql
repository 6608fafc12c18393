-- Customers linked by equal phone digits, equal trimmed lower-case email or
-- the duplicate-person key, followed through any number of links.
WITH RECURSIVE k AS (
  SELECT customer_id,
         regexp_replace(phone, '[^0-9]', '', 'g') AS phone_key,
         lower(trim(email, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(160))) AS email_key,
         lower(strip_accents(replace(replace(regexp_replace(trim(nfc_normalize(full_name), ' ' || chr(9) || chr(10) || chr(13)),
               '\s+', ' ', 'g'), 'Đ', 'D'), 'đ', 'd'))) AS name_key,
         date_of_birth
  FROM customers
),
links AS (
  SELECT a.customer_id AS src, b.customer_id AS dst FROM k a JOIN k b
    ON a.customer_id <> b.customer_id AND (
         (a.phone_key <> '' AND a.phone_key = b.phone_key)
      OR (a.email_key <> '' AND a.email_key = b.email_key)
      OR (a.name_key = b.name_key AND a.date_of_birth = b.date_of_birth AND a.phone_key = b.phone_key))
),
walk(node, reach) AS (
  SELECT src, dst FROM links
  UNION
  SELECT w.node, l.dst FROM walk w JOIN links l ON l.src = w.reach
),
comp AS (SELECT node, least(node, min(reach)) AS cluster_id FROM walk GROUP BY node)
SELECT node AS customer_id, cluster_id, count(*) OVER (PARTITION BY cluster_id)::BIGINT AS cluster_size FROM comp
