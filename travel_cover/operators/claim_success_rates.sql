-- Per stored contract: claims, claims approved by their assessment, and the
-- success rate half up to 2 places (0.00 without claims).
WITH a AS (SELECT claim_id, bool_or(result = 'approved') AS ok FROM assessments GROUP BY claim_id),
per AS (
  SELECT c.contract_id, count(*) AS n, count(*) FILTER (WHERE a.ok) AS n_ok
  FROM claims c LEFT JOIN a USING (claim_id) GROUP BY c.contract_id
)
SELECT k.contract_id, coalesce(n, 0)::BIGINT AS total_claims, coalesce(n_ok, 0)::BIGINT AS approved_claims,
       CASE WHEN coalesce(n, 0) = 0 THEN 0.00::DECIMAL(5,2)
            ELSE (((20000::HUGEINT * n_ok + n) // (2 * n)) / 100.0)::DECIMAL(5,2) END AS success_rate
FROM contracts k LEFT JOIN per USING (contract_id)
