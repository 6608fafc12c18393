-- Per claim type with assessed claims: exact median and max days to decision, mean days to payout.
WITH c AS (SELECT claim_id, claim_type_id, filing_date FROM claims WHERE claim_type_id IN (SELECT claim_type_id FROM claim_types)),
d AS (SELECT c.claim_type_id, (a.d - c.filing_date) AS days
      FROM c JOIN (SELECT claim_id, min(assessment_date) AS d FROM assessments GROUP BY 1) a USING (claim_id)),
p AS (SELECT c.claim_type_id, count(*) AS paid, avg(p.d - c.filing_date) AS mean_days
      FROM c JOIN (SELECT claim_id, min(payout_date) AS d FROM payouts GROUP BY 1) p USING (claim_id) GROUP BY 1)
SELECT d.claim_type_id, count(*)::BIGINT AS assessed, median(days)::DOUBLE AS median_days_to_decision,
       max(days)::INTEGER AS max_days_to_decision, coalesce(any_value(p.paid), 0)::BIGINT AS paid,
       any_value(p.mean_days)::DOUBLE AS mean_days_to_payout
FROM d LEFT JOIN p USING (claim_type_id) GROUP BY d.claim_type_id
