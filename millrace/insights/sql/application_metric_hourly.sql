-- uses: history_events
SELECT date_trunc('hour', occurred_at) AS event_hour, payload['metric'] AS metric,
    count(reading) AS reading_count, count(*) - count(reading) AS unreadable_count,
    min(reading) AS min_value, max(reading) AS max_value, favg(reading) AS avg_value, median(reading) AS median_value
FROM (
    SELECT *, try_cast(regexp_extract(payload['value'], '^-?\d{1,12}(\.\d{1,6})?$') AS DOUBLE) AS reading
    FROM history_events
    WHERE event_type = 'application.metric'
)
GROUP BY ALL
