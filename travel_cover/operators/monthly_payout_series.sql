-- Monthly payout totals and means labelled YYYY-MM.
WITH m AS (
  SELECT year(payout_date) AS y, month(payout_date) AS mo, count(*) AS n, sum(amount)::DECIMAL(20,2) AS total_amount,
         sum((amount * 100)::HUGEINT) AS total_cents
  FROM payouts GROUP BY 1, 2
)
SELECT printf('%04d-%02d', y, mo) AS month_label, total_amount,
       ((2 * total_cents + 100 * n) // (200 * n))::DECIMAL(14,0) AS avg_amount
FROM m
