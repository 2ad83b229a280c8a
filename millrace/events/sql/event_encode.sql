-- uses: history_rows
SELECT source_topic AS topic, partition_key AS record_key,
    json_object(
        'event_id', event_id, 'event_type', event_type, 'event_version', event_version, 'producer', producer,
        'occurred_at', strftime(occurred_at, '%Y-%m-%dT%H:%M:%S.%gZ'),
        'ingested_at', strftime(ingested_at, '%Y-%m-%dT%H:%M:%S.%gZ'),
        'correlation_id', correlation_id, 'partition_key', partition_key, 'payload', payload_json::JSON
    )::VARCHAR AS record_value
FROM history_rows
