SELECT layer, status, count(*) AS row_count,
    @percent[count(*); sum(count(*)) OVER (PARTITION BY layer)] AS share_pct
FROM (
    SELECT 'clean' AS layer, status FROM clean_shipments
    UNION ALL SELECT 'dead_letter', status FROM judged_shipments
    WHERE reason = 'UNKNOWN_STATUS_VALUE')
GROUP BY layer, status
