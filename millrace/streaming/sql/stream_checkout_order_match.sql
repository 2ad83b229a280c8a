-- uses: checkout_events, decoded_changes
SELECT c.*, o.id AS order_id, o.changed_at AS ordered_at,
    date_sub('millisecond', c.occurred_at, o.changed_at) AS delay_ms
FROM (
    SELECT DISTINCT event_id, customer_id, amount, occurred_at
    FROM checkout_events
    WHERE customer_id IS NOT NULL AND amount IS NOT NULL
) c
LEFT JOIN (
    SELECT DISTINCT image.id, image.customer_id, image.amount, changed_at
    FROM decoded_changes
    WHERE source_table = 'orders' AND usable AND op = 'c'
) o ON o.customer_id = c.customer_id AND o.amount = c.amount
    AND o.changed_at BETWEEN c.occurred_at AND c.occurred_at + INTERVAL 10 MINUTE
