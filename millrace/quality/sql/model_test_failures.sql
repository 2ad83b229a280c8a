-- uses: stg_events, dim_customer_orders
SELECT 'stg_events.producer_latency_ms.not_null' AS test_name, event_id AS offender, 1::BIGINT AS row_count
FROM stg_events WHERE producer_latency_ms IS NULL
UNION ALL
SELECT 'stg_events.producer.accepted_values', producer, count(*)
FROM stg_events WHERE producer NOT IN ('python-generator', 'php-generator') GROUP BY producer
UNION ALL
SELECT 'dim_customer_orders.email.not_null', customer_id::VARCHAR, 1
FROM dim_customer_orders WHERE email IS NULL
UNION ALL
SELECT 'dim_customer_orders.email.unique', email, count(*)
FROM dim_customer_orders GROUP BY email HAVING count(email) > 1
