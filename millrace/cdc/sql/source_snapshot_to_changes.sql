SELECT topic, id, 'r' AS op, '{"id":' || id || '}' AS record_key, image::VARCHAR AS after_json,
    ((id % 3 + 3) % 3)::INTEGER AS kafka_partition
FROM (
    SELECT 'cdc.mysql.inventory.orders' AS topic, id, json_object(
        'id', id, 'customer_id', customer_id, 'status', status, 'amount', amount::VARCHAR,
        'created_at', epoch_us(created_at) // 1000, 'updated_at', epoch_us(updated_at) // 1000) AS image
    FROM source_orders
    UNION ALL
    SELECT 'cdc.postgres.public.customers', id, json_object(
        'id', id, 'email', email, 'full_name', full_name, 'status', status,
        'created_at', strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ'),
        'updated_at', strftime(updated_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ'))
    FROM source_customers
)
