SELECT category_id, category_name, effective_start_date, effective_end_date, is_current
FROM category_versions
