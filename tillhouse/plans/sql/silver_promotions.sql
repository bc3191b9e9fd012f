SELECT promotion_id, discount, loaded_at AS dw_loaded_at
FROM clean_promotions
