-- Durations are in microseconds.
-- uses: samples_in_sight
WITH linked AS (
    SELECT *, lag(value) OVER (PARTITION BY labels_json, step_at ORDER BY sampled_at) AS previous
    FROM samples_in_sight
    WHERE metric = 'kafka_topic_partition_current_offset'
), ranges AS (
    SELECT labels_json, step_at, count(*) - 1 AS gaps, arg_min(value, sampled_at) AS opening,
        sum(CASE WHEN value < previous THEN value ELSE value - previous END) AS increase,
        epoch_us(max(sampled_at)) - epoch_us(min(sampled_at)) AS span,
        epoch_us(min(sampled_at)) - epoch_us(step_at - INTERVAL 5 MINUTE) AS to_start,
        epoch_us(step_at) - epoch_us(max(sampled_at)) AS to_end
    FROM linked
    GROUP BY labels_json, step_at
    HAVING count(*) > 1
), extended AS (
    SELECT *,
        least(if(to_start * gaps >= 1.1 * span, span / gaps / 2, to_start),
              CASE WHEN increase > 0 AND opening >= 0 THEN span * opening / increase END) AS head,
        if(to_end * gaps >= 1.1 * span, span / gaps / 2, to_end) AS tail
    FROM ranges
)
SELECT labels_json ->> 'topic' AS topic, step_at,
    sum(increase * (span + head + tail) / span / 300) AS records_per_second, count(*) AS series_count
FROM extended
GROUP BY ALL
