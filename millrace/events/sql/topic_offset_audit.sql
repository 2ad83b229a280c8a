WITH offsets AS (
    SELECT topic, kafka_partition, kafka_offset, count(*) AS copies,
        kafka_offset - lag(kafka_offset) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset) - 1 AS hole
    FROM (FROM event_records UNION ALL FROM order_records UNION ALL FROM customer_records)
    GROUP BY topic, kafka_partition, kafka_offset
)
SELECT topic, kafka_partition,
    topic IN ('app.python.events.v1', 'app.php.events.v1',
              'cdc.mysql.inventory.orders', 'cdc.postgres.public.customers') AS subscribed,
    sum(copies)::BIGINT AS row_count,
    count(*) AS offset_count,
    min(kafka_offset) AS first_offset,
    max(kafka_offset) AS last_offset,
    coalesce(sum(hole), 0)::BIGINT AS missing_offsets,
    count(*) FILTER (hole > 0) AS hole_count,
    coalesce(max(hole), 0) AS longest_hole
FROM offsets
GROUP BY topic, kafka_partition
