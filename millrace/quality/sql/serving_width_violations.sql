-- uses: served_events, orders_current, customers_current
WITH cells (table_name, row_key, column_name, text, max_bytes) AS (
    SELECT 'events_realtime', event_id,
        unnest(['event_id', 'event_type', 'producer', 'correlation_id', 'partition_key', 'source_topic']),
        unnest([event_id, event_type, producer, correlation_id, partition_key, source_topic]),
        unnest([36, 100, 64, 36, 100, 255])
    FROM served_events
    UNION ALL
    SELECT 'orders_current', id::VARCHAR, 'status', status, 32 FROM orders_current
    UNION ALL
    SELECT 'customers_current', id::VARCHAR,
        unnest(['email', 'full_name', 'status']), unnest([email, full_name, status]), unnest([320, 255, 32])
    FROM customers_current
)
SELECT table_name, row_key, column_name, strlen(text)::INTEGER AS byte_length, max_bytes
FROM cells
WHERE strlen(text) > max_bytes
