WITH wanted AS (
    SELECT unnest(['raw_customers', 'raw_stores', 'raw_products', 'raw_promotions']) AS source_table,
        unnest([customer_id, store_id, product_id, promotion_id]) AS id, order_date
    FROM sold_lines),
found AS (
    SELECT 'current' AS mode, source_table FROM wanted SEMI JOIN all_versions USING (source_table, id)
    UNION ALL SELECT 'point_in_time', source_table
    FROM wanted JOIN versions_by_run v USING (source_table, id)
    WHERE run = 3 AND @in_force[v; order_date])
SELECT lookup_mode, lines AS total_items,
    (SELECT count(*) FROM clean_order_items) - lines AS dropped_items, gross AS total_gross_revenue,
    refunds AS total_refunds, net AS total_net_revenue, returned AS returned_items,
    @percent[returned; lines] AS return_rate_pct,
    lines - count(*) FILTER (source_table = 'raw_customers') AS missing_customer,
    lines - count(*) FILTER (source_table = 'raw_stores') AS missing_store,
    lines - count(*) FILTER (source_table = 'raw_products') AS missing_product,
    lines - count(*) FILTER (source_table = 'raw_promotions') AS missing_promotion
FROM (SELECT unnest(['current', 'point_in_time']) AS lookup_mode, @line_totals[] FROM sold_lines)
LEFT JOIN found ON mode = lookup_mode
GROUP BY lookup_mode, lines, gross, refunds, net, returned
