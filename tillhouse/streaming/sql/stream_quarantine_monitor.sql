SELECT *,
    @percent[row_count; sum(row_count) OVER (PARTITION BY source_table, week_start)] AS share_pct
FROM (
    SELECT source_table, date_trunc('week', loaded_at)::DATE AS week_start,
        coalesce(reason, 'VALID') AS outcome, count(*) AS row_count
    FROM judged_rows WHERE is_transaction GROUP BY ALL)
