SELECT * FROM (
    SELECT order_id, min(loaded_at) AS first_seen_at, min(loaded_at) + INTERVAL 168 HOUR AS due_at
    FROM winning_orders GROUP BY order_id) o
WHERE due_at < '2024-09-01' AND NOT EXISTS (
    FROM judged_payments p WHERE reason IS NULL AND p.order_id = o.order_id AND loaded_at <= due_at)
