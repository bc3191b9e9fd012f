SELECT order_id, customer_id, store_id, order_date, promotion_id, loaded_at AS dw_loaded_at
FROM clean_orders
