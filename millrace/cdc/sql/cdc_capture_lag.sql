-- uses: decoded_changes
SELECT source_table, date_trunc('hour', committed_at) AS commit_hour,
    count(*) FILTER (op = 'c') AS insert_count,
    count(*) FILTER (op = 'u') AS update_count,
    count(*) FILTER (op = 'd') AS delete_count,
    avg(lag_ms) AS avg_lag_ms,
    list(lag_ms ORDER BY lag_ms)[(count(*) * 95 + 99) // 100] AS p95_lag_ms,
    max(lag_ms) AS max_lag_ms
FROM (SELECT *, date_diff('millisecond', committed_at, appended_at) AS lag_ms FROM decoded_changes)
WHERE usable AND op <> 'r' AND committed_at IS NOT NULL
GROUP BY source_table, commit_hour
