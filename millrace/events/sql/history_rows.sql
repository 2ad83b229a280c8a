SELECT
    event_id, event_type, event_version, producer,
    occurred_at AT TIME ZONE 'UTC' AS occurred_at,
    ingested_at AT TIME ZONE 'UTC' AS ingested_at,
    correlation_id, partition_key, payload,
    to_json(map_from_entries(list_sort(map_entries(payload))))::VARCHAR AS payload_json,
    source_topic, kafka_partition, kafka_offset, event_date
FROM event_history
