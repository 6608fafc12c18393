-- Contract-years whose stored claims exceed the plan's yearly quota.
SELECT c.contract_id, year(c.filing_date)::INTEGER AS filing_year, count(*)::BIGINT AS claims, pl.max_claims_per_year AS quota,
       (count(*) - pl.max_claims_per_year)::BIGINT AS excess
FROM claims c JOIN contracts k USING (contract_id) JOIN plans pl ON pl.plan_id = k.plan_id
GROUP BY c.contract_id, year(c.filing_date), pl.max_claims_per_year
HAVING count(*) > pl.max_claims_per_year
