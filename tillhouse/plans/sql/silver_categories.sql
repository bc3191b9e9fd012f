SELECT category_id, category_name, loaded_at AS dw_loaded_at
FROM clean_categories
