SELECT unnest(['LOGISTICS_ROLE', 'HR_ROLE']) AS caller_role, store_id, city, pincode,
    unnest([store_manager, '*** MASKED ***']) AS store_manager, orders AS total_orders_processed,
    shipped AS active_in_transit_shipments, arrived AS total_resolved_shipments,
    late AS total_late_shipments, @percent[arrived - late; arrived] AS on_time_delivery_rate_pct,
    @percent[late; arrived] AS late_delivery_rate_pct,
    CASE WHEN late * 20 < arrived * 3 THEN 'Efficient Routing'
        WHEN late * 10 < arrived * 3 THEN 'Moderate Delay Risk'
        WHEN arrived > 0 THEN 'Critical Bottleneck'
        ELSE 'No Resolved Data' END AS geographic_delivery_health,
    rank() OVER (ORDER BY late DESC) AS bottleneck_severity_rank
FROM store_sales
