SELECT order_date AS reporting_date, total_orders, gross_revenue, total_refunds, net_revenue,
    total_units_sold
FROM trading_days
