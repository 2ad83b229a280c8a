-- uses: merged_events, history_events
SELECT date_trunc('hour', occurred_at) AS event_hour, producer, event_type,
    count(*) FILTER (is_new) AS event_count,
    avg(date_sub('millisecond', occurred_at, ingested_at)) FILTER (is_new) AS avg_producer_latency_ms,
    max(ingested_at) FILTER (is_new) AS last_ingested_at,
    count(*) FILTER (NOT is_new) AS previous_event_count
FROM (SELECT *, true AS is_new FROM merged_events UNION ALL BY NAME SELECT *, false AS is_new FROM history_events)
GROUP BY ALL
HAVING event_count > 0
