-- Per signing month: contracts, premium, mean premium half up to whole VND, cancelled.
SELECT year(sign_date)::INTEGER AS sign_year, month(sign_date)::INTEGER AS sign_month, count(*)::BIGINT AS contracts,
       sum(total_premium)::DECIMAL(20,2) AS premium,
       ((2 * sum((total_premium * 100)::HUGEINT) + 100 * count(*)) // (200 * count(*)))::DECIMAL(14,0) AS avg_premium,
       count(*) FILTER (WHERE contract_status = 'cancelled')::BIGINT AS cancelled
FROM contracts GROUP BY 1, 2
