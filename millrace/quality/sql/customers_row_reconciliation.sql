-- uses: customers_current
SELECT coalesce(s.id, t.id) AS id,
    CASE WHEN t.id IS NULL THEN 'missing' WHEN s.id IS NULL THEN 'extra' ELSE 'different' END AS issue,
    s.email AS source_email, s.full_name AS source_full_name, s.status AS source_status,
    t.email AS target_email, t.full_name AS target_full_name, t.status AS target_status
FROM (SELECT id, email, full_name, status FROM source_customers) s FULL JOIN customers_current t ON s.id = t.id
WHERE s IS DISTINCT FROM t
