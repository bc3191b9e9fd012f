SELECT order_id, order_date, @amount[gross] AS gross_revenue, @amount[o.refunds] AS refunds,
    @amount[net] AS net_revenue, payment_amount, @amount[net_revenue - payment_amount] AS variance,
    CASE WHEN lines IS NULL THEN 'NO_ITEMS'
        WHEN order_id NOT IN (SELECT order_id FROM clean_payments) THEN 'NO_PAYMENT'
        WHEN payment_amount > gross THEN 'OVERPAID' WHEN payment_amount < gross THEN 'UNDERPAID'
        ELSE 'REFUND_ONLY' END AS cause
FROM order_sales o WHERE coalesce(net, 0) <> payment_amount
