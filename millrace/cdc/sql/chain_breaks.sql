-- Each change of both logs, judged against the last earlier effect on its subject.
-- uses: decoded_changes, change_effects
WITH subjects AS (
    SELECT *, op IN ('u', 'd') AND old_row.id IS NOT NULL AS has_before, if(has_before, old_row.id, new_row.id) AS id
    FROM decoded_changes
    WHERE usable
)
SELECT s.source_table, s.kafka_partition, s.kafka_offset, s.id, op,
    CASE
        WHEN op = 'c' AND NOT e.deleted THEN 'already_live'
        WHEN op IN ('u', 'd') AND coalesce(e.deleted, true) THEN 'unknown_row'
        WHEN has_before AND old_row IS DISTINCT FROM {
            id: e.id, customer_id: e.customer_id, email: e.email, full_name: e.full_name, status: e.status,
            amount: e.amount
        } THEN 'stale_before'
    END AS problem
FROM subjects s
LEFT JOIN change_effects e
    ON e.source_table = s.source_table AND e.id = s.id
    AND (e.kafka_partition, e.kafka_offset) < (s.kafka_partition, s.kafka_offset)
QUALIFY problem IS NOT NULL AND row_number() OVER (
    PARTITION BY s.source_table, s.kafka_partition, s.kafka_offset ORDER BY e.kafka_partition DESC, e.kafka_offset DESC
) = 1
