-- uses: customers_row_reconciliation
SELECT id, if(issue = 'missing', 'insert', 'update') AS repair,
    source_email AS email, source_full_name AS full_name, source_status AS status
FROM customers_row_reconciliation WHERE issue <> 'extra'
UNION ALL
SELECT id, 'delete', target_email, target_full_name, target_status
FROM customers_row_reconciliation WHERE issue = 'extra'
