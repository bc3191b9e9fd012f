WITH counted AS (
    SELECT table_name, column_name, is_key, count(row_id) AS rows_checked,
        count(row_id) - count(v) AS nulls,
        count(v) - count(DISTINCT (v, loaded_at)) FILTER (v IS NOT NULL) AS repeats,
        count(*) FILTER (length(v) > if(column_name = 'product_name', 255, 50)) AS too_long
    FROM (
        SELECT source_table AS table_name, row_id, loaded_at, unnest(column_names) AS column_name,
            unnest(column_names) = column_names[1] AS is_key, unnest(raw_values) AS v
        FROM feeds f LEFT JOIN judged_rows USING (source_table) WHERE f.is_transaction)
    GROUP BY ALL)
SELECT table_name, column_name, check_name, rows_checked, violations, violations = 0 AS passed
FROM (
    SELECT *, unnest(['KEY_NULL', 'KEY_REPEATED', 'TOO_LONG']) AS check_name,
        unnest([nulls, repeats, too_long]) AS violations
    FROM counted)
WHERE is_key OR check_name = 'TOO_LONG'
