WITH closing AS (
    SELECT metric, labels['topic'] AS topic, labels['partition'] AS part,
        CASE WHEN metric = 'kafka_consumergroup_current_offset' THEN labels['consumergroup'] END AS consumer_group,
        date_trunc('minute', sampled_at AT TIME ZONE 'UTC') AS minute_at,
        last(sample_value ORDER BY sampled_at, sample_value) AS value
    FROM metric_samples
    WHERE isfinite(sample_value)
    GROUP BY ALL
)
SELECT progress.consumer_group, topic, minute_at,
    sum(greatest(head.value - progress.value, 0)) AS total_lag,
    max(greatest(head.value - progress.value, 0)) AS max_lag,
    count(*) AS partition_count
FROM closing progress JOIN closing head USING (topic, part, minute_at)
WHERE progress.consumer_group IS NOT NULL AND head.metric = 'kafka_topic_partition_current_offset'
GROUP BY ALL
