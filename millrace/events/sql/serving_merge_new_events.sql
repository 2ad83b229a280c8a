-- uses: merged_events
SELECT event_id,
    CASE WHEN from_history THEN 'kept' WHEN in_both THEN 'updated' ELSE 'inserted' END AS merge_action,
    event_type, producer, occurred_at, ingested_at, source_topic, kafka_partition, kafka_offset
FROM merged_events
