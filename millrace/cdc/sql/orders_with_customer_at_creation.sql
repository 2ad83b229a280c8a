-- uses: change_effects
SELECT o.id AS order_id, o.customer_id, o.created_at AT TIME ZONE 'UTC' AS created_at,
    CASE WHEN c.id IS NULL THEN 'unknown' WHEN c.deleted THEN 'deleted' ELSE 'live' END AS customer_state,
    c.status AS customer_status, c.email
FROM source_orders o
LEFT JOIN (SELECT * FROM change_effects WHERE source_table = 'customers') c
    ON c.id = o.customer_id AND c.changed_at <= (o.created_at AT TIME ZONE 'UTC')
QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY c.kafka_partition DESC, c.kafka_offset DESC) = 1
