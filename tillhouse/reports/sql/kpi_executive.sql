SELECT gross AS gross_revenue, refunds AS total_refunds, net AS net_revenue, orders AS total_orders,
    units AS total_units_sold, @ratio[net; orders] AS avg_basket_size,
    @tenths[units; orders] AS avg_items_per_order, @percent[returned; lines] AS return_rate_pct,
    @percent[delivered; delivered + late] AS true_delivery_success_pct,
    @percent[late; delivered + late] AS late_shipment_pct, paid AS total_payments_collected,
    (net - paid)::DECIMAL(18, 2) AS revenue_vs_payment_variance
FROM (SELECT @line_totals[] FROM sold_lines) POSITIONAL JOIN (
    SELECT count(*) AS orders, sum(payment_amount)::DECIMAL(18, 2) AS paid,
        count(*) FILTER (shipment_status = 'DELIVERED') AS delivered,
        count(*) FILTER (shipment_status = 'LATE') AS late
    FROM settled_orders)
