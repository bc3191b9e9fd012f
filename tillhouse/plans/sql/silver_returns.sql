SELECT return_id, order_item_id, refund, loaded_at AS dw_loaded_at
FROM clean_returns
