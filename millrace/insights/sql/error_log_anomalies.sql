-- uses: history_events
WITH errors AS (
    SELECT payload['component'] AS component, date_trunc('hour', occurred_at) AS event_hour, count(*) AS errors
    FROM history_events
    WHERE event_type = 'system.log' AND payload['level'] = 'ERROR' AND payload['component'] IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT component, unnest((SELECT list(DISTINCT date_trunc('hour', occurred_at)) FROM history_events)) AS event_hour
    FROM (SELECT DISTINCT component FROM errors)
), counts AS (
    SELECT component, event_hour, coalesce(errors, 0) AS error_count,
        median(coalesce(errors, 0)) OVER (PARTITION BY component) AS usual_count
    FROM grid LEFT JOIN errors USING (component, event_hour)
)
SELECT *, median(abs(error_count - usual_count)) OVER (PARTITION BY component) AS spread,
    (error_count - usual_count) / greatest(spread, 1) AS score, score > 5 AS anomalous
FROM counts
