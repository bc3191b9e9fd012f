WITH seen AS (
    SELECT source_table, run_no AS run, id, reason, row_id,
        min(run_no) FILTER (reason IS NULL) OVER (PARTITION BY source_table, id) AS first_run
    FROM judged_rows),
counted AS (
    SELECT run AS run_no, source_table, count(row_id) AS rows_read, count(reason) AS rows_rejected,
        count(DISTINCT id) FILTER (reason IS NULL AND first_run = run) AS keys_inserted,
        count(DISTINCT id) FILTER (reason IS NULL AND first_run < run) AS keys_updated
    FROM (SELECT source_table, unnest([1, 2, 3]) AS run FROM feeds WHERE is_transaction)
    LEFT JOIN seen USING (source_table, run) GROUP BY ALL)
SELECT *, rows_read - rows_rejected - keys_inserted - keys_updated AS rows_superseded,
    @count[sum(keys_inserted) OVER so_far] AS clean_rows,
    @count[sum(rows_rejected) OVER so_far] AS dead_letter_rows
FROM counted WINDOW so_far AS (PARTITION BY source_table ORDER BY run_no)
