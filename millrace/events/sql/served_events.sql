-- uses: accepted_events
SELECT * EXCLUDE (appended_at)
FROM accepted_events
QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY source_topic DESC, kafka_partition DESC, kafka_offset DESC
) = 1
