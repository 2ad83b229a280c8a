-- uses: history_events
WITH checkouts AS (
    SELECT payload['currency'] AS currency, event_date, producer, payload['customer_id'] AS buyer,
        try_cast(regexp_extract(payload['amount'], '^-?\d{1,10}(\.\d{1,2})?$') AS DECIMAL(12, 2)) AS amount
    FROM history_events
    WHERE event_type = 'order.checkout'
)
SELECT CASE grouping(event_date, producer) WHEN 0 THEN 'producer' WHEN 1 THEN 'day' ELSE 'currency' END AS grain,
    currency, event_date, producer, count(*) AS checkout_count, count(*) - count(amount) AS unreadable_count,
    coalesce(sum(amount), 0)::DECIMAL(22, 2) AS revenue, count(DISTINCT buyer) AS buyer_count
FROM checkouts
GROUP BY currency, ROLLUP (event_date, producer)
