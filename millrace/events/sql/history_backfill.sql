-- uses: accepted_events
WITH added AS (
    SELECT DISTINCT source_topic, kafka_partition, kafka_offset, occurred_at::DATE AS event_date
    FROM accepted_events ANTI JOIN event_history USING (source_topic, kafka_partition, kafka_offset)
)
SELECT event_date, count(*) FILTER (NOT is_new) AS rows_before, count(*) FILTER (is_new) AS rows_added,
    count(*) AS rows_after
FROM (SELECT event_date, false AS is_new FROM event_history UNION ALL SELECT event_date, true FROM added)
GROUP BY event_date
