-- uses: decoded_changes
SELECT kafka_partition, kafka_offset, usable,
    unnest(CASE WHEN usable THEN {
        op: op, id: image.id, email: image.email, full_name: image.full_name, status: image.status,
        before_id: old_row.id, changed_at: changed_at
    } END)
FROM decoded_changes
WHERE source_table = 'customers'
