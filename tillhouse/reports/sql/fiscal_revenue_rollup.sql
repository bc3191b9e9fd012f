SELECT CASE grouping(y, q, c) WHEN 0 THEN 'city' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year'
        ELSE 'total' END AS rollup_level,
    coalesce(y, 0)::INT AS fiscal_year, coalesce(q, 0)::INT AS fiscal_quarter,
    coalesce(c, 'All') AS city, @amount[sum(total_transaction)] AS gross_revenue,
    @amount[sum(refund_amount)] AS refunds, @amount[sum(net_revenue)] AS net_revenue,
    @count[sum(qty)] AS units, count(DISTINCT order_id) AS order_count,
    count(DISTINCT customer_id) AS customer_count
FROM (
    SELECT l.*, year(order_date) + (month(order_date) > 3)::INT AS y,
        (quarter(order_date) + 2) % 4 + 1 AS q, coalesce(v.city, 'Unknown') AS c
    FROM sold_lines l
    LEFT JOIN store_versions v ON v.store_id = l.store_id AND @in_force[v; order_date]
    WHERE order_date <= '2024-09-01')
GROUP BY ROLLUP (y, q, c) HAVING count(*) > 0
