WITH writes AS (
    SELECT 'raw_stores' AS source_table, store_id AS business_key, effective_start_date,
        @run[effective_start_date] AS run FROM store_versions
    UNION ALL SELECT 'raw_categories', category_id, effective_start_date,
        @run[effective_start_date] FROM category_versions
    UNION ALL SELECT 'raw_promotions', promotion_id, effective_start_date,
        @run[effective_start_date] FROM promotion_versions
    UNION ALL SELECT 'raw_suppliers', supplier_id, effective_start_date, @run[loaded_at]
        FROM supplier_versions
    UNION ALL SELECT 'raw_customers', customer_id, effective_start_date, @run[loaded_at]
        FROM customer_versions
    UNION ALL SELECT 'raw_employees', employee_id, effective_start_date, @run[loaded_at]
        FROM employee_versions
    UNION ALL SELECT 'raw_products', product_id, effective_start_date, @run[loaded_at]
        FROM product_versions
    UNION ALL SELECT 'raw_orders', order_id, NULL, max(run) FROM orders_written GROUP BY order_id
    UNION ALL SELECT 'raw_order_items', order_item_id, NULL, max(run) FROM lines_written
        GROUP BY order_item_id)
SELECT source_table, business_key,
    row_number() OVER (PARTITION BY source_table, business_key ORDER BY effective_start_date)
        AS version_no,
    CASE run WHEN 1 THEN TIMESTAMP '2024-01-01 06:00:00' WHEN 2 THEN TIMESTAMP '2024-08-01 06:00:00'
        ELSE TIMESTAMP '2024-09-01 06:00:00' END AS dw_loaded_at
FROM writes
