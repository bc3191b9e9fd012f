WITH credited AS (
    SELECT unnest(['raw_customers', 'raw_products', 'raw_stores']) AS source_table,
        unnest([customer_id, product_id, store_id]) AS id, order_date, net_revenue
    FROM sold_lines),
entries AS (
    SELECT v.source_table[5:-2] AS board, v.id, @amount[sum(net_revenue)] AS net
    FROM versions_by_run v
    LEFT JOIN credited c ON c.source_table = v.source_table AND c.id = v.id
        AND @in_force[v; order_date]
    WHERE run = 3 AND v.source_table IN ('raw_customers', 'raw_products', 'raw_stores')
    GROUP BY ALL)
SELECT board, row_number() OVER (PARTITION BY board ORDER BY net DESC, id)::INT AS place,
    id AS business_key, net AS net_revenue
FROM entries QUALIFY place <= 15
