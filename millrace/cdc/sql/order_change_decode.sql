-- uses: decoded_changes
SELECT kafka_partition, kafka_offset, usable,
    unnest(CASE WHEN usable THEN {
        op: op, id: image.id, customer_id: image.customer_id, status: image.status, amount: image.amount,
        before_id: old_row.id, changed_at: changed_at
    } END)
FROM decoded_changes
WHERE source_table = 'orders'
