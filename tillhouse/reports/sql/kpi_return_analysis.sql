SELECT product_id, lines AS total_items, returned AS returned_items, gross AS gross_revenue,
    refunds AS total_refunds, @percent[refunds; gross] AS refund_pct,
    @percent[returned; lines] AS return_rate_pct,
    CASE WHEN returned * 20 < lines THEN 'Healthy'
        WHEN returned * 10 < lines THEN 'Watch / Moderate Risk'
        ELSE 'Critical Return Risk' END AS return_health_status
FROM (SELECT product_id, @line_totals[] FROM sold_lines GROUP BY ALL) WHERE returned > 0
