SELECT order_id, strftime(order_date, '%Y%m%d')::INT AS date_id,
    customer.id AS customer_id,
    store.id AS store_id,
    promotion.id AS promotion_id,
    customer.effective_start_date AS customer_start,
    store.effective_start_date AS store_start,
    promotion.effective_start_date AS promotion_start,
    payment_amount, shipment_status
FROM settled_orders f
LEFT JOIN versions_by_run customer ON customer.source_table = 'raw_customers'
    AND customer.run = 3 AND customer.id = f.customer_id AND year(customer.effective_end_date) = 9999
LEFT JOIN versions_by_run store ON store.source_table = 'raw_stores'
    AND store.run = 3 AND store.id = f.store_id AND year(store.effective_end_date) = 9999
LEFT JOIN versions_by_run promotion ON promotion.source_table = 'raw_promotions'
    AND promotion.run = 3 AND promotion.id = f.promotion_id AND year(promotion.effective_end_date) = 9999
