SELECT *, @ratio[net_revenue; total_orders] AS avg_order_value,
    lag(net_revenue) OVER (ORDER BY reporting_year) AS previous_year_revenue,
    @percent[net_revenue - previous_year_revenue; previous_year_revenue] AS yoy_revenue_growth_pct
FROM (
    SELECT year(order_date)::INT AS reporting_year, @amount[sum(gross)] AS gross_revenue,
        @amount[sum(refunds)] AS total_refunds, @amount[sum(net)] AS net_revenue,
        count(*) AS total_orders, @count[sum(units)] AS total_units_sold
    FROM order_sales WHERE order_date <= '2024-09-01' GROUP BY ALL)
