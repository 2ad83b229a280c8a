-- uses: history_rows
SELECT event_id,
    count(*) AS row_count,
    count(DISTINCT (source_topic, kafka_partition, kafka_offset)) AS delivery_count,
    count(DISTINCT source_topic) AS topic_count,
    count(DISTINCT occurred_at) AS occurred_at_count,
    count(DISTINCT coalesce(payload_json, '')) AS payload_count,
    min(ingested_at) AS first_ingested_at,
    max(ingested_at) AS last_ingested_at
FROM history_rows
GROUP BY event_id
HAVING count(*) > 1
