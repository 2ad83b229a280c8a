-- uses: dim_customer_orders
SELECT * FROM dim_customer_orders
