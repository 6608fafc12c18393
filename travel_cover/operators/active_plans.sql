-- Plans on sale, as stored.
SELECT plan_id, plan_name, description, base_premium_per_person_per_day, max_claims_per_year, is_active
FROM plans WHERE is_active
