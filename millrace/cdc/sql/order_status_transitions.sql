-- uses: decoded_changes
SELECT *, change_count / sum(change_count) OVER (PARTITION BY from_status) AS from_share
FROM (
    SELECT old_row.status AS from_status, new_row.status AS to_status,
        count(*) AS change_count, count(DISTINCT new_row.id) AS order_count
    FROM decoded_changes
    WHERE source_table = 'orders' AND usable AND op = 'u' AND old_row.id IS NOT NULL
        AND old_row.status IS DISTINCT FROM new_row.status
    GROUP BY ALL
)
