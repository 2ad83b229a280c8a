-- uses: accepted_events
SELECT event_id, occurred_at,
    try_cast(regexp_extract(payload['customer_id'], '^\d{1,18}$') AS BIGINT) AS customer_id,
    try_cast(regexp_extract(payload['amount'], '^-?\d{1,10}(\.\d{1,2})?$') AS DECIMAL(12, 2)) AS amount
FROM accepted_events
WHERE event_type = 'order.checkout'
