-- uses: served_events
SELECT producer, count(*) AS event_count,
    count(*) FILTER (ingested_at > TIMESTAMP '2026-03-29 23:00:00'
    AND ingested_at <= TIMESTAMP '2026-03-30') AS last_hour_count
FROM served_events
GROUP BY producer
