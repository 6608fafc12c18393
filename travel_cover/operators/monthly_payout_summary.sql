-- Per payout month: count, exact total, mean half up to whole VND, newest first.
WITH m AS (
  SELECT year(payout_date)::INTEGER AS payout_year, month(payout_date)::INTEGER AS payout_month,
         count(*)::BIGINT AS num_payouts, sum(amount)::DECIMAL(20,2) AS total_amount,
         sum((amount * 100)::HUGEINT) AS total_cents
  FROM payouts GROUP BY 1, 2
)
SELECT payout_year, payout_month, num_payouts, total_amount,
       ((2 * total_cents + 100 * num_payouts) // (200 * num_payouts))::DECIMAL(14,0) AS avg_amount,
       row_number() OVER (ORDER BY payout_year DESC, payout_month DESC)::BIGINT AS position
FROM m
