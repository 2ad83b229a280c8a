-- Each sample once for every step whose five-minute lookback holds it.
-- uses: series_samples
SELECT *
FROM (
    SELECT *, time_bucket(INTERVAL 15 SECOND, sampled_at) + to_seconds(15 * unnest(range(21))) AS step_at
    FROM series_samples
)
WHERE sampled_at <= step_at AND sampled_at > step_at - INTERVAL 5 MINUTE
    AND step_at <= (SELECT max(sampled_at) AT TIME ZONE 'UTC' FROM metric_samples)
