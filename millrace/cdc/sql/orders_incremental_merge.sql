-- uses: change_effects, orders_current
WITH saved AS (
    SELECT id, customer_id, status, amount
    FROM change_effects
    WHERE source_table = 'orders' AND appended_at < TIMESTAMP '2026-03-23'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY kafka_partition DESC, kafka_offset DESC) = 1 AND NOT deleted
)
SELECT coalesce(m.id, s.id) AS id, m.customer_id, m.status, m.amount,
    CASE
        WHEN s.id IS NULL THEN 'inserted'
        WHEN m.id IS NULL THEN 'deleted'
        WHEN s IS DISTINCT FROM m THEN 'updated'
        ELSE 'unchanged'
    END AS merge_action
FROM saved s FULL JOIN orders_current m ON s.id = m.id
