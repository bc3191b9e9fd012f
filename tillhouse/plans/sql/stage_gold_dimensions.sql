WITH sizes AS (
    SELECT run AS run_no, source_table, count(DISTINCT id) AS current_rows, count(id) AS total_rows
    FROM (SELECT source_table, unnest([1, 2, 3]) AS run FROM feeds WHERE NOT is_transaction)
    LEFT JOIN versions_by_run USING (source_table, run) GROUP BY ALL)
SELECT run_no, source_table, current_rows - lag(current_rows, 1, 0) OVER w AS new_keys,
    total_rows - lag(total_rows, 1, 0) OVER w AS versions_opened,
    versions_opened - new_keys AS versions_closed, current_rows, total_rows
FROM sizes WINDOW w AS (PARTITION BY source_table ORDER BY run_no)
