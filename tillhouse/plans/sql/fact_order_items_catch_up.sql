SELECT order_item_id, order_id, strftime(order_date, '%Y%m%d')::INT AS date_id,
    customer.id AS customer_id,
    store.id AS store_id,
    product.id AS product_id,
    promotion.id AS promotion_id,
    customer.effective_start_date AS customer_start,
    store.effective_start_date AS store_start,
    product.effective_start_date AS product_start,
    promotion.effective_start_date AS promotion_start,
    qty, total_transaction, refund_amount, net_revenue, is_returned
FROM sold_lines f
LEFT JOIN versions_by_run customer ON customer.source_table = 'raw_customers'
    AND customer.run = 3 AND customer.id = f.customer_id AND @in_force[customer; order_date]
LEFT JOIN versions_by_run store ON store.source_table = 'raw_stores'
    AND store.run = 3 AND store.id = f.store_id AND @in_force[store; order_date]
LEFT JOIN versions_by_run product ON product.source_table = 'raw_products'
    AND product.run = 3 AND product.id = f.product_id AND @in_force[product; order_date]
LEFT JOIN versions_by_run promotion ON promotion.source_table = 'raw_promotions'
    AND promotion.run = 3 AND promotion.id = f.promotion_id AND @in_force[promotion; order_date]
