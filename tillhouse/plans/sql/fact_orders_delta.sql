SELECT order_id, strftime(order_date, '%Y%m%d')::INT AS date_id,
    customer.id AS customer_id,
    store.id AS store_id,
    promotion.id AS promotion_id,
    customer.effective_start_date AS customer_start,
    store.effective_start_date AS store_start,
    promotion.effective_start_date AS promotion_start,
    payment_amount, shipment_status, f.run AS last_run
FROM orders_written f
LEFT JOIN versions_by_run customer ON customer.source_table = 'raw_customers'
    AND customer.run = f.run AND customer.id = f.customer_id AND @in_force[customer; order_date]
LEFT JOIN versions_by_run store ON store.source_table = 'raw_stores'
    AND store.run = f.run AND store.id = f.store_id AND @in_force[store; order_date]
LEFT JOIN versions_by_run promotion ON promotion.source_table = 'raw_promotions'
    AND promotion.run = f.run AND promotion.id = f.promotion_id AND @in_force[promotion; order_date]
QUALIFY f.run = max(f.run) OVER (PARTITION BY order_id)
