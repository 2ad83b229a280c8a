-- uses: checkout_events
SELECT e.*, c.id IS NOT NULL AS known_customer, c.email, c.status AS customer_status
FROM checkout_events e LEFT JOIN source_customers c ON c.id = e.customer_id
