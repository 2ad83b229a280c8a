-- uses: served_events
WITH fates AS (
    SELECT topic, kafka_partition, kafka_offset, date_trunc('hour', appended_at AT TIME ZONE 'UTC') AS arrival_hour,
        CASE
            WHEN topic NOT IN ('app.python.events.v1', 'app.php.events.v1') THEN 'unsubscribed'
            WHEN try(json_type(record_value)) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN (topic, kafka_partition, kafka_offset)
                IN (SELECT (source_topic, kafka_partition, kafka_offset) FROM served_events) THEN 'served'
            WHEN (topic, kafka_partition, kafka_offset)
                IN (SELECT (source_topic, kafka_partition, kafka_offset) FROM accepted_events) THEN 'superseded'
            ELSE 'incomplete'
        END AS fate
    FROM event_records
), positions AS (
    SELECT *, count(*) AS reads FROM fates GROUP BY ALL
)
SELECT topic, arrival_hour, sum(reads)::BIGINT AS row_count, sum(reads - 1)::BIGINT AS reread_count,
    count(*) FILTER (fate = 'unsubscribed') AS unsubscribed_count,
    count(*) FILTER (fate = 'malformed') AS malformed_count,
    count(*) FILTER (fate = 'incomplete') AS incomplete_count,
    count(*) FILTER (fate = 'superseded') AS superseded_count,
    count(*) FILTER (fate = 'served') AS served_count,
    sum(if(fate IN ('superseded', 'served'), reads, 0))::BIGINT AS history_count
FROM positions
GROUP BY ALL
