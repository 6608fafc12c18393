-- Open claims per type and age band on 2026-05-01, with the oldest filing.
SELECT claim_type_id,
       CASE WHEN greatest(DATE '2026-05-01' - filing_date, 0) <= 7 THEN '0-7'
            WHEN greatest(DATE '2026-05-01' - filing_date, 0) <= 30 THEN '8-30'
            WHEN greatest(DATE '2026-05-01' - filing_date, 0) <= 90 THEN '31-90'
            ELSE '91+' END AS age_band,
       count(*)::BIGINT AS open_claims, min(filing_date) AS oldest_filing_date
FROM claims WHERE claim_status IN ('pending', 'under_review')
GROUP BY 1, 2
