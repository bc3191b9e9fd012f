SELECT shipment_id, order_id, status, loaded_at AS dw_loaded_at
FROM clean_shipments
