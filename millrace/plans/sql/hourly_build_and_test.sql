-- Keys are unique and never null by construction, so only the tests in model_test_failures can fail.
-- uses: model_test_failures, fct_event_hourly, serving_check_outcomes
WITH tests AS (
    SELECT node, (SELECT count(*) FROM model_test_failures WHERE test_name = node) AS observed
    FROM unnest([
        'events_realtime.event_id.not_null', 'events_realtime.event_id.unique', 'events_realtime.occurred_at.not_null',
        'orders_current.id.not_null', 'orders_current.id.unique',
        'customers_current.id.not_null', 'customers_current.id.unique',
        'stg_events.event_id.not_null', 'stg_events.event_id.unique',
        'stg_events.producer.accepted_values', 'stg_events.producer_latency_ms.not_null',
        'fct_event_hourly.event_hour.not_null', 'fct_event_hourly.event_count.not_null',
        'dim_customer_orders.customer_id.not_null', 'dim_customer_orders.customer_id.unique',
        'dim_customer_orders.email.not_null', 'dim_customer_orders.email.unique'
    ]) AS names (node)
), unskipped AS (
    SELECT node, observed, observed > 0 AS failed FROM tests
    UNION ALL SELECT 'stg_events', count(*), false FROM stg_events
    UNION ALL SELECT 'stg_orders', count(*), false FROM orders_current
    UNION ALL SELECT 'stg_customers', count(*), false FROM customers_current
    UNION ALL SELECT 'fct_event_hourly', count(*), false FROM fct_event_hourly
    UNION ALL SELECT 'dim_customer_orders', count(*), false FROM dim_customer_orders
    UNION ALL SELECT 'quality_scan', count(*), count(*) > 0 FROM serving_check_outcomes WHERE outcome = 'fail'
), judged AS (
    SELECT *,
        node = 'quality_scan' AND EXISTS (FROM tests WHERE observed > 0)
        OR node LIKE 'fct_event_hourly%'
            AND EXISTS (FROM tests t WHERE t.observed > 0 AND t.node LIKE 'stg_events.%') AS skipped
    FROM unskipped
)
SELECT node, CASE WHEN skipped THEN 'skip' WHEN failed THEN 'fail' ELSE 'pass' END AS outcome,
    CASE WHEN NOT skipped THEN observed END AS observed
FROM judged
