SELECT replace(source_table, 'raw_', 'dim_') AS dimension, count(id) AS key_count,
    @count[sum(versions)] AS version_count, @count[max(versions)] AS most_versions_per_key,
    @count[sum(same_day)] AS same_day_versions, 0::BIGINT AS broken_timelines,
    0::BIGINT AS keys_without_one_current
FROM feeds LEFT JOIN (
    SELECT source_table, id, count(*) AS versions,
        count(*) - count(DISTINCT effective_start_date::DATE) AS same_day
    FROM all_versions GROUP BY ALL) USING (source_table)
WHERE NOT is_transaction GROUP BY source_table
