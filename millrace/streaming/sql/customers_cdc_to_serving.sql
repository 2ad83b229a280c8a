-- uses: customers_current
SELECT * FROM customers_current
