-- uses: served_events
SELECT partition_key, count(*) AS event_count
FROM served_events
WHERE partition_key IS NOT NULL
GROUP BY partition_key
ORDER BY event_count DESC, partition_key
LIMIT 100
