-- uses: component_availability
SELECT step_at, sum(up_value) AS healthy_count, count(*) AS target_count, step_at = max(step_at) OVER () AS is_latest
FROM component_availability
GROUP BY step_at
