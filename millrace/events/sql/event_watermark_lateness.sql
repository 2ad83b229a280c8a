-- uses: accepted_events
SELECT *, date_diff('millisecond', occurred_at, watermark_at) AS late_by_ms
FROM (
    SELECT *, max(occurred_at) OVER (
        PARTITION BY source_topic, kafka_partition ORDER BY kafka_offset ROWS BETWEEN UNBOUNDED PRECEDING
        AND 1 PRECEDING
    ) - INTERVAL 10 SECOND AS watermark_at
    FROM (SELECT DISTINCT source_topic, kafka_partition, kafka_offset, event_id, occurred_at FROM accepted_events)
)
WHERE occurred_at <= watermark_at
