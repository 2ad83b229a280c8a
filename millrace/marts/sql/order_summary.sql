-- uses: orders_current
SELECT customer_id, count(*) AS order_count, sum(amount)::DECIMAL(22, 2) AS lifetime_value, max(id) AS latest_order_id
FROM orders_current
GROUP BY customer_id
