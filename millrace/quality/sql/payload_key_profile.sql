-- uses: served_events
SELECT event_type, entry.key AS payload_key, count(*) AS event_count,
    count(*) - count(entry.value) AS null_count, count(DISTINCT entry.value) AS distinct_values,
    count(*) / max(events_of_type) AS key_share, min(occurred_at) AS first_seen_at, max(occurred_at) AS last_seen_at
FROM (
    SELECT *, unnest(map_entries(payload)) AS entry
    FROM (SELECT *, count(*) OVER (PARTITION BY event_type) AS events_of_type FROM served_events)
)
GROUP BY ALL
