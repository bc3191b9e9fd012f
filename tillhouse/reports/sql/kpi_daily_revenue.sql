SELECT order_date AS reporting_date, * EXCLUDE (order_date, previous),
    @ratio[net_revenue; total_orders] AS daily_avg_order_value,
    (SELECT @amount[sum(w.net_revenue)] FROM trading_days w
        WHERE w.order_date BETWEEN d.order_date - 6 AND d.order_date) AS rolling_7_day_revenue,
    @percent[net_revenue - previous; previous] AS dod_revenue_growth_pct
FROM (SELECT *, lag(net_revenue) OVER (ORDER BY order_date) AS previous FROM trading_days) d
WHERE order_date <= '2024-09-01'
