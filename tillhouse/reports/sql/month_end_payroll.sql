WITH staffed AS (
    SELECT month_end, employee_id, store_id, salary
    FROM (
        SELECT last_day(unnest(generate_series(DATE '2017-12-01', DATE '2024-08-01',
            INTERVAL 1 MONTH))) AS month_end)
    JOIN employee_versions v ON @in_force[v; month_end])
SELECT s.month_end, s.store_id, count(*) AS head_count, @count[sum(s.salary)] AS total_payroll,
    count(*) - count(earlier.employee_id) AS arrivals
FROM staffed s LEFT JOIN staffed earlier ON earlier.employee_id = s.employee_id
    AND earlier.store_id = s.store_id AND last_day(earlier.month_end + 1) = s.month_end
WHERE s.month_end >= '2018-01-31' GROUP BY ALL
