-- uses: accepted_events
WITH logs AS (
    SELECT DISTINCT event_id, occurred_at, payload['component'] AS component, payload['level'] AS level
    FROM accepted_events
    WHERE event_type = 'system.log'
)
SELECT component, window_start, count(*) AS log_count, count(*) FILTER (level = 'ERROR') AS error_count,
    error_count / log_count AS error_rate
FROM (SELECT *, date_trunc('minute', occurred_at) - to_minutes(unnest(range(5))) AS window_start FROM logs)
GROUP BY component, window_start
HAVING error_count > 0
