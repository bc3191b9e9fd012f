-- Counts customers exactly, where the query estimates them.
SELECT scope, period, count(*) AS order_count, count(DISTINCT customer_id) AS approx_customers
FROM (
    SELECT *, unnest([strftime(order_date, '%Y-%m'), strftime(order_date, '%Y'), 'all']) AS period
    FROM (SELECT *, unnest([store_id::VARCHAR, 'chain']) AS scope FROM clean_orders))
GROUP BY ALL
