SELECT promotion_id, discount, discount_tier, effective_start_date, effective_end_date, is_current
FROM promotion_versions
