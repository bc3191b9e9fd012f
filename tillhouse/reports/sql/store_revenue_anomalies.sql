WITH days AS (
    SELECT store_id, order_date, @line_totals[] FROM sold_lines
    WHERE order_date <= '2024-09-01' GROUP BY ALL),
compared AS (
    SELECT d.store_id, d.order_date, d.net,
        sum(e.net) FILTER (e.order_date >= d.order_date - 6) AS week,
        count(*) FILTER (e.order_date < d.order_date) AS n,
        sum(e.net) FILTER (e.order_date < d.order_date) AS usual
    FROM days d JOIN days e
        ON e.store_id = d.store_id AND e.order_date BETWEEN d.order_date - 28 AND d.order_date
    GROUP BY ALL)
SELECT store_id, order_date AS reporting_date, net AS net_revenue,
    @amount[week] AS rolling_7_day_revenue, n AS baseline_days, @ratio[usual; n] AS baseline_revenue,
    CASE WHEN n < 7 OR usual <= 0 THEN 'NO_BASELINE' WHEN net * n >= 2 * usual THEN 'SPIKE'
        WHEN 2 * net * n <= usual THEN 'DIP' ELSE 'NORMAL' END AS revenue_signal
FROM compared
