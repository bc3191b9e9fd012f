SELECT supplier_id, country_code, is_domestic, vendor_name, products_sold, lines AS line_count,
    units, net AS net_revenue, refunds, @percent[returned; lines] AS return_rate_pct,
    rank() OVER (ORDER BY net DESC) AS revenue_rank
FROM clean_suppliers JOIN (
    SELECT s.supplier_id, country_code, is_domestic, count(DISTINCT l.product_id) AS products_sold,
        @line_totals[]
    FROM sold_lines l
    JOIN product_versions p ON p.product_id = l.product_id AND @in_force[p; order_date]
    JOIN supplier_versions s ON s.supplier_id = p.supplier_id AND @in_force[s; order_date]
    GROUP BY ALL) USING (supplier_id)
