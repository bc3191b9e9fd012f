-- Counts distinct values exactly, where the query estimates them.
SELECT table_name, column_name, count(row_id) AS row_count, count(row_id) - count(v) AS null_count,
    count(*) FILTER (@placeholder[v]) AS placeholder_count, count(@integer[v]) AS integer_count,
    max(length(v)) AS max_length, count(DISTINCT v) AS approx_distinct
FROM (
    SELECT source_table AS table_name, row_id, unnest(column_names) AS column_name,
        unnest(raw_values) AS v
    FROM feeds LEFT JOIN judged_rows USING (source_table))
GROUP BY ALL
