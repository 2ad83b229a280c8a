-- uses: decoded_changes
WITH changes AS (SELECT * FROM decoded_changes WHERE source_table = 'orders' AND usable)
SELECT kafka_partition, kafka_offset, 0 AS row_no, if(op = 'd', '-D', '-U') AS row_kind,
    old_row.id, old_row.customer_id, old_row.status, old_row.amount
FROM changes
WHERE op IN ('u', 'd') AND old_row.id IS NOT NULL
UNION ALL
SELECT kafka_partition, kafka_offset, if(op = 'u' AND old_row.id IS NOT NULL, 1, 0), if(op = 'u', '+U', '+I'),
    new_row.id, new_row.customer_id, new_row.status, new_row.amount
FROM changes
WHERE op <> 'd'
