WITH spent AS (
    SELECT v.customer_id, count(order_id) AS orders, @amount[sum(net)] AS spend,
        @count[sum(o.units)] AS units, sum(o.returned) AS returned
    FROM customer_versions v
    LEFT JOIN order_sales o ON o.customer_id = v.customer_id AND @in_force[v; order_date]
    GROUP BY ALL)
SELECT unnest(['MARKETING_ROLE', 'HR_ROLE']) AS caller_role, customer_id,
    unnest([customer_name, '*** MASKED ***']) AS customer_name,
    unnest([phone_number, '*** MASKED ***']) AS phone_number, city,
    date_diff('month', signup_date, DATE '2024-09-01')::INT AS tenure_months,
    orders AS lifetime_order_count, spend AS total_lifetime_spend, units AS total_lifetime_items,
    @ratio[spend; orders] AS avg_order_value, @percent[returned; units] AS lifetime_return_rate_pct,
    CASE WHEN spend <= 0 THEN 'Prospect / Zero-Spend' WHEN spend < 1000 THEN 'Bronze'
        WHEN spend < 5000 THEN 'Silver' WHEN spend < 10000 THEN 'Gold'
        ELSE 'Platinum' END AS ltv_tier,
    rank() OVER (ORDER BY spend DESC) AS customer_rank
FROM customer_versions JOIN spent USING (customer_id) WHERE is_current
