-- uses: served_events
SELECT event_type, date_trunc('hour', occurred_at) AS event_hour, count(*) AS event_count
FROM served_events
GROUP BY ALL
