-- uses: served_events
SELECT * EXCLUDE (payload), date_sub('millisecond', occurred_at, ingested_at) AS producer_latency_ms FROM served_events
