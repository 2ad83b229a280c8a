-- uses: change_effects
WITH turning_points AS (
    SELECT *
    FROM (SELECT *, [deleted::VARCHAR, email, full_name, status] AS state
        FROM change_effects WHERE source_table = 'customers')
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY kafka_partition, kafka_offset)
)
SELECT id, (count(*) FILTER (NOT deleted) OVER in_log_order)::INTEGER AS version_no, email, full_name, status,
    changed_at AS valid_from, lead(changed_at) OVER in_log_order AS valid_to, valid_to IS NULL AS is_current
FROM turning_points
WINDOW in_log_order AS (PARTITION BY id ORDER BY kafka_partition, kafka_offset)
QUALIFY NOT deleted
