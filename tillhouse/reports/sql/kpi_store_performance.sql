SELECT unnest(['HR_ROLE', 'FINANCE_ROLE']) AS caller_role, store_id, city, pincode,
    unnest([store_manager, '*** MASKED ***']) AS store_manager, revenue AS total_revenue,
    units AS total_units_sold, orders AS total_orders, @ratio[revenue; orders] AS avg_order_value,
    @percent[returned; lines] AS return_rate_pct, @percent[late; arrived] AS late_shipment_pct,
    CASE WHEN lines = 0 THEN 'No Data'
        WHEN returned * 25 < lines * 2 AND (arrived = 0 OR late * 5 < arrived * 2) THEN 'Healthy'
        ELSE 'Needs Attention' END AS store_health_status,
    rank() OVER (ORDER BY revenue DESC) AS store_revenue_rank
FROM store_sales
