-- uses: customers_current, orders_current
SELECT c.id AS customer_id, c.email, c.full_name, c.status AS customer_status,
    count(o.id) AS order_count, coalesce(sum(o.amount), 0)::DECIMAL(22, 2) AS lifetime_value,
    max(o.id) AS latest_order_id
FROM customers_current c LEFT JOIN orders_current o ON o.customer_id = c.id
GROUP BY ALL
