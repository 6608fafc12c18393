-- Approved and rejected claim counts per claim type, one row per decision.
WITH a AS (SELECT claim_id, bool_or(result = 'approved') AS ok, bool_or(result = 'rejected') AS nok
           FROM assessments GROUP BY claim_id),
per AS (SELECT c.claim_type_id, count(*) FILTER (WHERE a.ok) AS n_ok, count(*) FILTER (WHERE a.nok) AS n_no
        FROM claims c LEFT JOIN a USING (claim_id) GROUP BY c.claim_type_id)
SELECT ct.claim_type_id, ct.type_name, 'approved' AS decision, coalesce(n_ok, 0)::BIGINT AS claims
FROM claim_types ct LEFT JOIN per USING (claim_type_id)
UNION ALL
SELECT ct.claim_type_id, ct.type_name, 'rejected', coalesce(n_no, 0)::BIGINT
FROM claim_types ct LEFT JOIN per USING (claim_type_id)
