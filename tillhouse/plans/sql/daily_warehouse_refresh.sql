WITH calls AS (
    SELECT unnest([1, 2, 3, 4]) AS call_no, unnest([
        count(*) FILTER (first_run), 0, count(*) FILTER (NOT first_run AND is_master),
        count(*) FILTER (NOT first_run AND NOT is_master)]) > 0 AS ran
    FROM (
        SELECT @run[loaded_at] = 1 AS first_run, is_master FROM (
            SELECT loaded_at, false AS is_master FROM raw_orders
            UNION SELECT loaded_at, false FROM raw_order_items
            UNION SELECT loaded_at, false FROM raw_payments
            UNION SELECT loaded_at, false FROM raw_returns
            UNION SELECT loaded_at, false FROM raw_shipments
            UNION SELECT loaded_at, true FROM raw_stores
            UNION SELECT loaded_at, true FROM raw_suppliers
            UNION SELECT loaded_at, true FROM raw_customers
            UNION SELECT loaded_at, true FROM raw_employees
            UNION SELECT loaded_at, true FROM raw_products
            UNION SELECT loaded_at, true FROM raw_categories
            UNION SELECT loaded_at, true FROM raw_promotions)))
SELECT call_no, layer, source_table, ran,
    if(call_no >= if(is_transaction, 4, 3), new_rows, old_rows) AS row_count
FROM (SELECT *, unnest([1, 2, 3, 4]) AS call_no FROM table_sizes) JOIN calls USING (call_no)
