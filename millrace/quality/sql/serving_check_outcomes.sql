-- The quality scan without its id and its free-text details.
-- uses: served_events, orders_current, customers_current
WITH observed (check_name, observed_value) AS (
    SELECT 'events_realtime.row_count', count(*)::DOUBLE FROM served_events
    UNION ALL SELECT 'events_realtime.missing_count.event_id', count(*) - count(event_id) FROM served_events
    UNION ALL SELECT 'events_realtime.duplicate_count.event_id', count(*)
        FROM (SELECT event_id FROM served_events GROUP BY event_id HAVING count(event_id) > 1)
    UNION ALL SELECT 'events_realtime.missing_count.occurred_at', count(*) - count(occurred_at) FROM served_events
    UNION ALL SELECT 'events_realtime.freshness.occurred_at', epoch(TIMESTAMP '2026-03-30 00:07:00' - max(occurred_at))
        FROM served_events
    UNION ALL SELECT 'events_realtime.invalid_count.producer', count(*)
        FROM served_events WHERE producer NOT IN ('python-generator', 'php-generator')
    UNION ALL SELECT 'orders_current.row_count', count(*) FROM orders_current
    UNION ALL SELECT 'orders_current.missing_count.id', count(*) - count(id) FROM orders_current
    UNION ALL SELECT 'orders_current.duplicate_count.id', count(*)
        FROM (SELECT id FROM orders_current GROUP BY id HAVING count(id) > 1)
    UNION ALL SELECT 'orders_current.invalid_count.amount', count(*) FROM orders_current WHERE amount < 0
    UNION ALL SELECT 'orders_current.invalid_count.status', count(*)
        FROM orders_current WHERE status NOT IN ('created', 'paid', 'shipped', 'cancelled')
    UNION ALL SELECT 'customers_current.row_count', count(*) FROM customers_current
    UNION ALL SELECT 'customers_current.missing_count.id', count(*) - count(id) FROM customers_current
    UNION ALL SELECT 'customers_current.duplicate_count.id', count(*)
        FROM (SELECT id FROM customers_current GROUP BY id HAVING count(id) > 1)
    UNION ALL SELECT 'customers_current.duplicate_count.email', count(*)
        FROM (SELECT email FROM customers_current GROUP BY email HAVING count(email) > 1)
    UNION ALL SELECT 'customers_current.invalid_count.status', count(*)
        FROM customers_current WHERE status NOT IN ('active', 'trial', 'inactive', 'suspended')
)
SELECT TIMESTAMP '2026-03-30 00:07:00' AS scanned_at, check_name,
    if(CASE split_part(check_name, '.', 2)
        WHEN 'row_count' THEN observed_value > 0
        WHEN 'freshness' THEN observed_value < 900
        ELSE observed_value = 0
    END, 'pass', 'fail') AS outcome,
    observed_value
FROM observed
