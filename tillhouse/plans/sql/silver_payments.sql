SELECT payment_id, order_id, payment_amount, loaded_at AS dw_loaded_at
FROM clean_payments
