-- uses: orders_current
SELECT coalesce(s.id, t.id) AS id,
    CASE WHEN t.id IS NULL THEN 'missing' WHEN s.id IS NULL THEN 'extra' ELSE 'different' END AS issue,
    s.customer_id AS source_customer_id, s.status AS source_status, s.amount AS source_amount,
    t.customer_id AS target_customer_id, t.status AS target_status, t.amount AS target_amount
FROM (SELECT id, customer_id, status, amount FROM source_orders) s FULL JOIN orders_current t ON s.id = t.id
WHERE s IS DISTINCT FROM t
