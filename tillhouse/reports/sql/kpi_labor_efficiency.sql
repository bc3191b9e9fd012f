WITH ranked AS (
    SELECT *, rank() OVER (ORDER BY revenue DESC) AS revenue_rank
    FROM store_sales LEFT JOIN (
        SELECT store_id, count(*) AS heads, sum(salary)::BIGINT AS payroll
        FROM clean_employees GROUP BY ALL) USING (store_id))
SELECT caller_role, store_id, city, if(cleared, store_manager, '*** MASKED ***') AS store_manager,
    @count[heads] AS active_employees, revenue AS total_store_revenue, orders AS total_orders,
    @ratio[revenue; heads] AS revenue_per_employee,
    CASE WHEN heads IS NULL THEN 'No Staff Data'
        WHEN lines = 0 OR revenue >= heads * 1000000 THEN 'High Performing'
        WHEN revenue >= heads * 500000 THEN 'Average' ELSE 'Underperforming' END AS efficiency_tier,
    revenue_rank, if(cleared, payroll, NULL) AS total_payroll_cost,
    if(cleared, @ratio[revenue; payroll], NULL) AS labor_roi_ratio
FROM (
    SELECT *, unnest(['FINANCE_ROLE', 'MARKETING_ROLE']) AS caller_role,
        unnest([true, false]) AS cleared
    FROM ranked)
