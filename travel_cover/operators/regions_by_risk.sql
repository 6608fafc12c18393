-- Regions ranked by multiplier, then id.
SELECT region_id, region_name, premium_multiplier,
       row_number() OVER (ORDER BY premium_multiplier, region_id)::INTEGER AS position
FROM regions
