WITH held (child_table, column_name, missing_id) AS (
    SELECT 'raw_orders', 'customer_id', customer_id FROM clean_orders
    UNION ALL SELECT 'raw_orders', 'store_id', store_id FROM clean_orders
    UNION ALL SELECT 'raw_orders', 'promotion_id', promotion_id FROM clean_orders
    UNION ALL SELECT 'raw_order_items', 'order_id', order_id FROM clean_order_items
    UNION ALL SELECT 'raw_order_items', 'product_id', product_id FROM clean_order_items
    UNION ALL SELECT 'raw_payments', 'order_id', order_id FROM clean_payments
    UNION ALL SELECT 'raw_shipments', 'order_id', order_id FROM clean_shipments
    UNION ALL SELECT 'raw_returns', 'order_item_id', order_item_id FROM clean_returns
    UNION ALL SELECT 'raw_products', 'category_id', category_id FROM clean_products
    UNION ALL SELECT 'raw_products', 'supplier_id', supplier_id FROM clean_products
    UNION ALL SELECT 'raw_employees', 'store_id', store_id FROM clean_employees),
parents AS (
    SELECT column_names[1] AS column_name, id AS missing_id, reason
    FROM judged_rows JOIN feeds USING (source_table))
SELECT child_table, column_name, missing_id, count(*) AS child_rows,
    EXISTS (FROM parents p WHERE p.column_name = h.column_name AND p.missing_id = h.missing_id)
        AS parent_rejected
FROM held h ANTI JOIN (FROM parents WHERE reason IS NULL) USING (column_name, missing_id)
WHERE missing_id IS NOT NULL GROUP BY child_table, column_name, missing_id
