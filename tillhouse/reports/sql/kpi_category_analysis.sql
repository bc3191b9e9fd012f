SELECT label AS product_category, units AS total_units_sold, net AS total_revenue,
    @percent[net; sum(net) OVER ()] AS category_revenue_contribution_pct,
    @ratio[net; units] AS avg_revenue_per_unit, returned AS total_returns,
    @percent[returned; lines] AS category_return_rate_pct,
    CASE WHEN returned * 25 < lines THEN 'Healthy'
        WHEN returned * 25 < lines * 2 THEN 'Moderate Return Risk'
        ELSE 'High Return Risk' END AS category_health_status,
    rank() OVER (ORDER BY net DESC) AS category_rank
FROM (
    SELECT coalesce(product_category, 'Unassigned / Orphan SKU') AS label, @line_totals[]
    FROM sold_lines l
    JOIN product_versions v ON v.product_id = l.product_id AND @in_force[v; order_date]
    GROUP BY ALL)
