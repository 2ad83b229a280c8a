-- uses: orders_current
SELECT id AS order_id, customer_id, status AS order_status, amount FROM orders_current
