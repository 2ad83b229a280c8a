-- uses: series_samples
WITH up AS (
    SELECT labels_json ->> 'job' AS job, labels_json ->> 'instance' AS instance, sampled_at, max(value) AS value
    FROM series_samples
    WHERE metric = 'up'
    GROUP BY ALL
), runs AS (
    SELECT *, count(*) FILTER (value <> 0) OVER in_time AS run, lead(sampled_at) OVER in_time AS next_at
    FROM up
    WINDOW in_time AS (PARTITION BY job, instance ORDER BY sampled_at)
)
SELECT job, instance, min(sampled_at) AS started_at, max(sampled_at) AS last_down_at,
    last(next_at ORDER BY sampled_at) AS recovered_at, count(*) AS down_samples,
    epoch(recovered_at - started_at) AS duration_seconds
FROM runs
WHERE value = 0
GROUP BY job, instance, run
