-- uses: orders_current, customers_current
WITH counts (table_name, source_count, target_count) AS (
    SELECT 'orders', (SELECT count(*) FROM source_orders), (SELECT count(*) FROM orders_current)
    UNION ALL
    SELECT 'customers', (SELECT count(*) FROM source_customers), (SELECT count(*) FROM customers_current)
)
SELECT *, bool_and(ok) OVER () AS all_ok
FROM (SELECT *, abs(source_count - target_count) AS delta, delta <= 10 AS ok FROM counts)
