-- uses: accepted_events
WITH scans AS (
    SELECT source_topic, unnest((
        SELECT generate_series(
            date_trunc('hour', min(appended_at)), date_trunc('hour', max(appended_at)) + INTERVAL 1 HOUR,
            INTERVAL 1 HOUR)
        FROM accepted_events
    )) + INTERVAL 7 MINUTE AS scanned_at
    FROM (SELECT DISTINCT source_topic FROM accepted_events)
)
SELECT s.source_topic, scanned_at, max(occurred_at) AS newest_occurred_at,
    date_sub('millisecond', newest_occurred_at, scanned_at) AS age_ms, coalesce(age_ms < 900000, false) AS fresh
FROM scans s LEFT JOIN accepted_events e ON e.source_topic = s.source_topic AND e.appended_at <= scanned_at
GROUP BY s.source_topic, scanned_at
