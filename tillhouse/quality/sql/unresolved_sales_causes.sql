WITH wanted AS (
    SELECT unnest(['raw_customers', 'raw_stores', 'raw_products', 'raw_promotions']) AS source_table,
        unnest([customer_id, store_id, product_id, promotion_id]) AS id, order_date, net_revenue
    FROM sold_lines),
unresolved AS (
    SELECT *, EXISTS (FROM all_versions v WHERE v.source_table = w.source_table AND v.id = w.id)
        AS is_known
    FROM wanted w ANTI JOIN (FROM versions_by_run WHERE run = 3) v
        ON v.source_table = w.source_table AND v.id = w.id AND @in_force[v; order_date]
    WHERE id IS NOT NULL)
SELECT column_names[1] AS column_name, if(is_known, 'BEFORE_FIRST_VERSION', 'UNKNOWN') AS cause,
    count(DISTINCT id) AS id_count, count(*) AS line_count, @amount[sum(net_revenue)] AS net_revenue
FROM unresolved JOIN feeds USING (source_table) GROUP BY ALL
