SELECT order_item_id, order_id, product_id, product_name, qty, total_transaction,
    @ratio[total_transaction; qty]::DECIMAL(10, 2) AS unit_price, loaded_at AS dw_loaded_at
FROM clean_order_items
