SELECT category_id, count(*) AS line_count,
    if(count(DISTINCT x) > 1, avg(qty) - avg(x) * covar_pop(x, qty) / var_pop(x), NULL) AS base_units,
    if(count(DISTINCT x) > 1, covar_pop(x, qty) / var_pop(x), NULL) AS units_per_point,
    if(count(DISTINCT x) > 1 AND count(DISTINCT qty) > 1, corr(x, qty) ** 2, NULL) AS r_squared
FROM (
    SELECT category_id, qty, coalesce(discount, 0) AS x
    FROM sold_lines l
    JOIN product_versions p ON p.product_id = l.product_id AND @in_force[p; order_date]
    LEFT JOIN promotion_versions m ON m.promotion_id = l.promotion_id AND @in_force[m; order_date])
WHERE category_id IS NOT NULL GROUP BY category_id
