-- uses: stg_events
SELECT date_trunc('hour', occurred_at) AS event_hour, producer, event_type,
    count(*) AS event_count, avg(producer_latency_ms) AS avg_producer_latency_ms, max(ingested_at) AS last_ingested_at
FROM stg_events
GROUP BY ALL
