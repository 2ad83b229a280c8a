-- uses: history_events
SELECT event_date, producer, list_sort(list(date_sub('millisecond', occurred_at, ingested_at))) AS latencies
FROM history_events
WHERE ingested_at IS NOT NULL
GROUP BY event_date, producer
