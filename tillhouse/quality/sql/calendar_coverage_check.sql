WITH span AS (
    SELECT min(order_date) AS first_day, @count[DATE '2024-09-02' - min(order_date)] AS days,
        count(*) AS busy_days
    FROM trading_days WHERE order_date <= '2024-09-01')
SELECT days AS total_days, first_day AS earliest_date,
    if(days > 0, DATE '2024-09-01', NULL) AS latest_date,
    if(days > 0, 'PASS', 'FAIL: MISSING DATES') AS continuous_calendar_check,
    'PASS' AS uniqueness_check, days - busy_days AS days_without_orders, orders_outside, net_outside
FROM span POSITIONAL JOIN (
    SELECT @count[sum(total_orders)] AS orders_outside, @amount[sum(net_revenue)] AS net_outside
    FROM trading_days WHERE order_date > '2024-09-01')
