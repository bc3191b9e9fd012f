SELECT price_tier, coalesce(discount_tier, 'No Promotion') AS discount_tier, count(*) AS line_count,
    @count[sum(qty)] AS units, @amount[sum(total_transaction)] AS gross_revenue,
    sum(qty * price)::DECIMAL(38, 2) AS list_value,
    @percent[sum(qty * price - total_transaction); sum(qty * price)] AS markdown_pct,
    count(*) FILTER (abs(total_transaction - qty * price * (1 - coalesce(discount, 0)::INT * 0.01)
        ::DECIMAL(3, 2)) > 0.01) AS off_price_lines
FROM sold_lines l
JOIN product_versions p ON p.product_id = l.product_id AND @in_force[p; order_date]
LEFT JOIN promotion_versions m ON m.promotion_id = l.promotion_id AND @in_force[m; order_date]
GROUP BY 1, 2
