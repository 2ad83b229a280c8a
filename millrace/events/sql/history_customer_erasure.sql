-- uses: history_rows, customer_change_decode, customers_current
WITH erased AS (
    SELECT coalesce(list(id::VARCHAR), []) AS ids
    FROM customer_change_decode ANTI JOIN customers_current USING (id)
    WHERE op = 'd'
)
SELECT * EXCLUDE (payload)
FROM history_rows
WHERE NOT list_has_any((FROM erased), [partition_key, payload['user_id'], payload['customer_id']])
