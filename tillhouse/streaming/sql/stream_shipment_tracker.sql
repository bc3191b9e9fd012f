SELECT *, if(first_status = 'SHIPPED', resolved_at::DATE - first_seen_at::DATE, NULL)::INT
    AS days_in_transit
FROM (
    SELECT shipment_id, last(order_id ORDER BY loaded_at) AS order_id,
        last(r.status ORDER BY loaded_at) AS status,
        first(r.status ORDER BY loaded_at) AS first_status, min(loaded_at) AS first_seen_at,
        min(loaded_at) FILTER (r.status <> 'SHIPPED') AS resolved_at,
        count(*) FILTER (r.status <> status_before) AS status_changes
    FROM (
        SELECT *, lag(status) OVER (PARTITION BY shipment_id ORDER BY loaded_at) AS status_before
        FROM winning_shipments) r
    GROUP BY shipment_id)
