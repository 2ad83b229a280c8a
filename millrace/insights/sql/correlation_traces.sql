-- uses: history_events
SELECT correlation_id, count(*) AS event_count, count(DISTINCT producer) AS producer_count,
    min(occurred_at) AS started_at, max(occurred_at) AS ended_at,
    first(event_id ORDER BY occurred_at, event_id) AS first_event_id,
    first(event_type ORDER BY occurred_at, event_id) AS first_event_type,
    count(*) FILTER (event_type = 'system.log' AND payload['level'] = 'ERROR') AS error_count
FROM history_events
WHERE correlation_id IS NOT NULL
GROUP BY correlation_id
