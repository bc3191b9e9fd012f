WITH written AS (
    SELECT 'order_item_fact' AS fact_table, run, order_item_id AS fact_key, net_revenue AS amount,
        customer_id, order_date
    FROM lines_written
    UNION ALL SELECT 'order_fact', run, order_id, payment_amount, customer_id, order_date
    FROM orders_written),
standing AS (
    SELECT f.*, v.id IS NULL AS unresolved, lag(f.run) OVER w IS NULL AS is_new,
        lead(f.run, 1, 4) OVER w AS replaced_in
    FROM written f LEFT JOIN versions_by_run v ON v.source_table = 'raw_customers'
        AND v.run = f.run AND v.id = f.customer_id AND @in_force[v; order_date]
    WINDOW w AS (PARTITION BY fact_table, fact_key ORDER BY f.run))
SELECT r.run AS run_no, r.fact_table, count(*) FILTER (s.run = r.run AND is_new) AS rows_inserted,
    count(*) FILTER (s.run = r.run AND NOT is_new) AS rows_updated, count(fact_key) AS total_rows,
    @amount[sum(amount)] AS total_amount, count(*) FILTER (unresolved) AS missing_customer
FROM (SELECT run, unnest(['order_item_fact', 'order_fact']) AS fact_table FROM runs) r
LEFT JOIN standing s ON s.fact_table = r.fact_table AND s.run <= r.run AND r.run < replaced_in
GROUP BY ALL
