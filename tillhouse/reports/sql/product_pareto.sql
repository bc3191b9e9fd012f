SELECT product_id, place, net AS net_revenue, @amount[running] AS cumulative_revenue,
    @percent[running; total] AS cumulative_pct,
    CASE WHEN running - net < total * 0.8 THEN 'A' WHEN running - net < total * 0.95 THEN 'B'
        ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER w AS place, sum(net) OVER w AS running, sum(net) OVER () AS total
    FROM (SELECT product_id, @line_totals[] FROM sold_lines GROUP BY ALL)
    WHERE net > 0 WINDOW w AS (ORDER BY net DESC, product_id))
