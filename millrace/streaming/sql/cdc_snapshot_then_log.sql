-- uses: last_effects
WITH snapshots AS (
    SELECT 'orders' AS source_table, id, status, customer_id, amount, NULL AS email, NULL AS full_name FROM source_orders
    UNION ALL
    SELECT 'customers', id, status, NULL, NULL, email, full_name FROM source_customers
)
SELECT source_table, id, 'log' AS origin, status, customer_id, amount, email, full_name
FROM last_effects WHERE NOT deleted
UNION ALL
SELECT source_table, id, 'snapshot', status, customer_id, amount, email, full_name
FROM snapshots ANTI JOIN last_effects USING (source_table, id)
