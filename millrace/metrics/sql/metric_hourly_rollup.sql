-- uses: series_samples
SELECT metric, labels_json, date_trunc('hour', sampled_at) AS sample_hour, count(*) AS sample_count,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS avg_value,
    arg_max(value, sampled_at) AS closing_value
FROM series_samples
GROUP BY ALL
