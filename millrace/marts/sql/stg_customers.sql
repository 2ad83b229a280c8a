-- uses: customers_current
SELECT id AS customer_id, email, full_name, status AS customer_status FROM customers_current
