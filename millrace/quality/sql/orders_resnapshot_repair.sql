-- uses: orders_row_reconciliation
SELECT id, if(issue = 'missing', 'insert', 'update') AS repair,
    source_customer_id AS customer_id, source_status AS status, source_amount AS amount
FROM orders_row_reconciliation WHERE issue <> 'extra'
UNION ALL
SELECT id, 'delete', target_customer_id, target_status, target_amount
FROM orders_row_reconciliation WHERE issue = 'extra'
