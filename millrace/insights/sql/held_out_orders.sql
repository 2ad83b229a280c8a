-- The orders to score, with the two rules to beat: their amount, and the share cancelled among earlier orders.
WITH orders AS (
    SELECT id, status = 'cancelled' AS cancelled, amount, created_at >= TIMESTAMPTZ '2026-03-16 00:00:00Z' AS held_out
    FROM source_orders
)
SELECT id AS order_id, cancelled, amount::DOUBLE AS amount,
    (SELECT avg(cancelled::INTEGER) FROM orders WHERE NOT held_out) AS earlier_share
FROM orders
WHERE held_out
