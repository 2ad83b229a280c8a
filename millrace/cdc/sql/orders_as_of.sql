-- uses: change_effects
SELECT id, customer_id, status, amount, changed_at
FROM change_effects
WHERE source_table = 'orders' AND changed_at <= TIMESTAMP '2026-03-16'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY kafka_partition DESC, kafka_offset DESC) = 1 AND NOT deleted
