-- uses: orders_current
SELECT * FROM orders_current
