-- uses: accepted_events
WITH distinct_events AS (
    SELECT DISTINCT event_id, event_type, partition_key AS user_key, occurred_at
    FROM accepted_events
    WHERE event_type IN ('user.activity', 'order.checkout') AND partition_key IS NOT NULL
), breaks AS (
    SELECT *, occurred_at > lag(occurred_at) OVER (PARTITION BY user_key ORDER BY occurred_at) + INTERVAL 30 MINUTE
        AS is_break
    FROM distinct_events
), numbered AS (
    SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY user_key ORDER BY occurred_at) AS session_no FROM breaks
)
SELECT user_key, min(occurred_at) AS started_at, max(occurred_at) AS ended_at,
    count(*) AS event_count, count(*) FILTER (event_type = 'order.checkout') AS checkout_count
FROM numbered
GROUP BY user_key, session_no
