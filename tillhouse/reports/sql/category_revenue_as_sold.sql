SELECT year(order_date)::INT AS reporting_year,
    coalesce(c.category_name, 'Unknown') AS category_at_sale,
    coalesce(c_now.category_name, 'Unknown') AS category_today, count(*) AS line_count,
    @count[sum(qty)] AS units, @amount[sum(net_revenue)] AS net_revenue
FROM sold_lines l
LEFT JOIN product_versions p ON p.product_id = l.product_id AND @in_force[p; order_date]
LEFT JOIN category_versions c ON c.category_id = p.category_id AND @in_force[c; order_date]
LEFT JOIN clean_products p_now ON p_now.product_id = l.product_id
LEFT JOIN clean_categories c_now ON c_now.category_id = p_now.category_id
GROUP BY ALL
