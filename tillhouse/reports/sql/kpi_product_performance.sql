WITH sold AS (
    SELECT l.product_id, @line_totals[] FROM sold_lines l
    JOIN product_versions v ON v.product_id = l.product_id AND @in_force[v; order_date]
    GROUP BY ALL)
SELECT product_id, product_name, product_category, price AS current_catalog_price,
    @count[units] AS total_units_sold, @amount[net] AS total_lifetime_revenue,
    @ratio[net; units] AS avg_actual_selling_price,
    @percent[coalesce(net, 0); sum(net) OVER ()] AS revenue_contribution_pct,
    @count[returned] AS total_returns, @percent[returned; lines] AS return_rate_pct,
    CASE WHEN returned * 20 < lines THEN 'Healthy'
        WHEN returned * 10 < lines THEN 'Watch / Moderate Risk'
        WHEN lines > 0 THEN 'Critical Return Risk' ELSE 'No Sales Data' END AS return_health_status,
    rank() OVER (ORDER BY coalesce(net, 0) DESC) AS product_revenue_rank
FROM clean_products LEFT JOIN sold USING (product_id)
