SELECT 'raw_payments' AS source_table, order_id AS parent_id, count(*) AS child_rows,
    min(payment_id) AS first_child_id, max(payment_id) AS last_child_id,
    count(DISTINCT payment_amount) AS distinct_values, @amount[sum(payment_amount)] AS total_amount
FROM clean_payments GROUP BY order_id HAVING count(*) > 1
UNION ALL SELECT 'raw_shipments', order_id, count(*), min(shipment_id), max(shipment_id),
    count(DISTINCT status), NULL
FROM clean_shipments GROUP BY order_id HAVING count(*) > 1
UNION ALL SELECT 'raw_returns', order_item_id, count(*), min(return_id), max(return_id),
    count(DISTINCT refund), @amount[sum(refund)]
FROM clean_returns GROUP BY order_item_id HAVING count(*) > 1
