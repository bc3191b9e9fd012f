SELECT product_id, product_category, product_name, category_id, supplier_id, price, price_tier,
    effective_start_date, effective_end_date, is_current
FROM product_versions
