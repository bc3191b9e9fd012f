WITH members AS (
    SELECT customer_id, date_trunc('month', signup_date)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY date_trunc('month', signup_date)) AS cohort_size
    FROM clean_customers)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS tenure_months, cohort_size,
    count(DISTINCT customer_id) AS active_customers, count(*) AS order_count,
    @amount[sum(payment_amount)] AS payment_total,
    @percent[count(DISTINCT customer_id); cohort_size] AS retention_pct
FROM members JOIN settled_orders USING (customer_id)
WHERE order_date >= cohort_month GROUP BY 1, 2, 3
