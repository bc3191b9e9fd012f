SELECT shipment_id, order_id, status, loaded_at AS dw_loaded_at, reason IS NOT NULL AS from_replay
FROM judged_shipments
WHERE reason IS NULL OR (reason = 'UNKNOWN_STATUS_VALUE' AND status IN ('CANCELLED', 'PENDING'))
QUALIFY @latest[shipment_id]
