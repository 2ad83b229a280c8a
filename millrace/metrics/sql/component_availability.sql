-- uses: samples_in_sight
SELECT labels_json ->> 'job' AS job, labels_json ->> 'instance' AS instance, step_at,
    last(value ORDER BY sampled_at, value) AS up_value
FROM samples_in_sight
WHERE metric = 'up'
GROUP BY ALL
