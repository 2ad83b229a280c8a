-- The finite samples, one per series and instant.
SELECT metric, to_json(map_from_entries(list_sort(map_entries(labels))))::VARCHAR AS labels_json,
    sampled_at AT TIME ZONE 'UTC' AS sampled_at, max(sample_value) AS value
FROM metric_samples
WHERE isfinite(sample_value)
GROUP BY ALL
