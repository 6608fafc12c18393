-- Per claim type, unused ones too: claims, approvals, rejections, approval
-- rate half up to 1 place (null without claims), paid out, rank by claims.
WITH a AS (SELECT claim_id, bool_or(result = 'approved') AS ok, bool_or(result = 'rejected') AS nok
           FROM assessments GROUP BY claim_id),
pay AS (SELECT claim_id, sum(amount) AS paid FROM payouts GROUP BY claim_id),
per AS (
  SELECT c.claim_type_id, count(*) AS n, count(*) FILTER (WHERE a.ok) AS n_ok, count(*) FILTER (WHERE a.nok) AS n_no,
         sum(pay.paid) AS paid
  FROM claims c LEFT JOIN a USING (claim_id) LEFT JOIN pay USING (claim_id) GROUP BY c.claim_type_id
)
SELECT ct.claim_type_id, ct.type_name, coalesce(n, 0)::BIGINT AS total_claims, coalesce(n_ok, 0)::BIGINT AS approved,
       coalesce(n_no, 0)::BIGINT AS rejected,
       CASE WHEN coalesce(n, 0) = 0 THEN NULL ELSE (((2000::HUGEINT * n_ok + n) // (2 * n)) / 10.0)::DECIMAL(4,1) END AS approval_rate,
       coalesce(paid, 0)::DECIMAL(20,2) AS total_paid_out,
       row_number() OVER (ORDER BY coalesce(n, 0) DESC, ct.claim_type_id)::BIGINT AS position
FROM claim_types ct LEFT JOIN per USING (claim_type_id)
