-- uses: history_rows
SELECT *
FROM history_rows
QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY source_topic DESC, kafka_partition DESC, kafka_offset DESC
) = 1
