-- uses: decoded_changes
WITH rendered AS (
    SELECT *, [
        CASE
            WHEN r IS NULL THEN NULL
            WHEN source_table = 'orders' THEN
                json_object('id', r.id, 'customer_id', r.customer_id, 'status', r.status, 'amount', r.amount::VARCHAR)
            ELSE json_object('id', r.id, 'email', r.email, 'full_name', r.full_name, 'status', r.status)
        END::VARCHAR
        FOR r IN [old_row, new_row]
    ] AS images
    FROM decoded_changes
    WHERE usable
)
SELECT concat_ws(':', source_table, kafka_partition, kafka_offset) AS change_id,
    source_table, kafka_partition, kafka_offset, op, image.id, changed_at,
    images[1] AS before_json, images[2] AS after_json
FROM rendered
