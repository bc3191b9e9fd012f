WITH history AS (
    SELECT *, true AS present FROM judged_customers WHERE reason IS NULL
    UNION ALL BY NAME
    SELECT @integer[r.customer_id] AS customer_id, loaded_at, row_id, false AS present
    FROM raw_customers r WHERE row_action = 'DELETE'),
states AS (
    SELECT run, customer_id, city, signup_date, customer_name, dob, phone_number, address
    FROM (FROM runs JOIN history ON @run[loaded_at] <= run QUALIFY @latest[run, customer_id])
    WHERE present),
earlier AS (SELECT * REPLACE (run + 1 AS run) FROM states WHERE run < 3),
changes AS (
    SELECT 'INSERT' AS change_action, * FROM (FROM states EXCEPT FROM earlier)
    UNION ALL SELECT 'DELETE', * FROM (FROM earlier EXCEPT FROM states))
SELECT run AS run_no, change_action, count(*) OVER (PARTITION BY run, customer_id) = 2 AS is_update,
    * EXCLUDE (run, change_action)
FROM changes
