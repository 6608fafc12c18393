-- Every claim type with its coverage terms.
SELECT claim_type_id, type_name, description, coverage_percentage, max_coverage_amount FROM claim_types
