SELECT product_id, product_category, product_name, category_id, supplier_id, price,
    loaded_at AS dw_loaded_at
FROM clean_products
