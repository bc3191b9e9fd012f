-- Cleans the three tables anew for the close of every month.
WITH months AS (
    SELECT DISTINCT date_trunc('month', order_date)::DATE AS month_start,
        month_start + INTERVAL 1 MONTH + INTERVAL 1 DAY AS closes_at
    FROM winning_orders),
orders_then AS (
    FROM months JOIN winning_orders ON loaded_at < closes_at
    QUALIFY @latest[month_start, order_id] AND date_trunc('month', order_date) = month_start),
items_then AS (
    SELECT month_start, order_id, order_item_id, total_transaction
    FROM months JOIN winning_order_items ON loaded_at < closes_at
    QUALIFY @latest[month_start, order_item_id]),
refunds_then AS (
    SELECT month_start, order_item_id, sum(refund) AS refunded
    FROM (FROM months JOIN winning_returns ON loaded_at < closes_at
        QUALIFY @latest[month_start, return_id])
    GROUP BY ALL),
reported AS (
    SELECT month_start, count(DISTINCT order_id) AS orders,
        sum(total_transaction - coalesce(refunded, 0)) AS net
    FROM orders_then LEFT JOIN items_then USING (month_start, order_id)
    LEFT JOIN refunds_then USING (month_start, order_item_id) GROUP BY ALL),
standing AS (
    SELECT date_trunc('month', order_date)::DATE AS month_start, count(*) AS orders, sum(net) AS net
    FROM order_sales GROUP BY ALL)
SELECT month_start, @count[r.orders] AS reported_orders, @count[s.orders] AS final_orders,
    @amount[r.net] AS reported_net, @amount[s.net] AS final_net,
    @amount[final_net - reported_net] AS restated_by
FROM reported r FULL JOIN standing s USING (month_start)
