SELECT store_id, reporting_year,
    row_number() OVER (store_year ORDER BY net DESC, product_id)::INT AS place, product_id,
    net AS net_revenue, units, @percent[net; sum(net) OVER store_year] AS store_share_pct
FROM (
    SELECT store_id, year(order_date)::INT AS reporting_year, product_id, @line_totals[]
    FROM sold_lines GROUP BY ALL)
WINDOW store_year AS (PARTITION BY store_id, reporting_year) QUALIFY place <= 15
