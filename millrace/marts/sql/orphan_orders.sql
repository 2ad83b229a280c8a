-- uses: orders_current, customers_current, change_effects
SELECT o.id AS order_id, o.customer_id, o.amount,
    CASE
        WHEN o.customer_id IS NULL THEN 'null_customer'
        WHEN o.customer_id IN (SELECT id FROM change_effects WHERE source_table = 'customers') THEN 'deleted_customer'
        ELSE 'unknown_customer'
    END AS cause
FROM orders_current o ANTI JOIN customers_current c ON o.customer_id = c.id
