-- Every plan with the daily rate rounded half up to whole VND, comma-grouped.
SELECT plan_id, plan_name, format('{:,}', round(base_premium_per_person_per_day, 0)::HUGEINT) AS price_text,
       max_claims_per_year, is_active
FROM plans
