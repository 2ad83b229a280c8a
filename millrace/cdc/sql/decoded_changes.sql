-- Both change logs, one row per position. The images have the fields of orders and of customers.
WITH records AS (
    SELECT DISTINCT source_table, kafka_partition, kafka_offset, appended_at AT TIME ZONE 'UTC' AS appended_at,
        CASE WHEN try(json_type(record_value)) = 'OBJECT' THEN record_value END AS envelope
    FROM (SELECT 'orders' AS source_table, * FROM order_records UNION ALL SELECT 'customers', * FROM customer_records)
), images AS (
    SELECT *, [
        CASE WHEN json_type(image) = 'OBJECT' THEN {
            id: try_cast(regexp_extract(image ->> 'id', '^-?\d+$') AS BIGINT),
            customer_id: try_cast(regexp_extract(image ->> 'customer_id', '^-?\d+$') AS BIGINT),
            email: image ->> 'email',
            full_name: image ->> 'full_name',
            status: image ->> 'status',
            amount: try_cast(
                if(json_type(image, 'amount') = 'VARCHAR', regexp_extract(image ->> 'amount', '^-?\d+(\.\d+)?$'),
                    image ->> 'amount')
                AS DECIMAL(12, 2))
        } END
        FOR image IN json_extract(envelope, ['before', 'after'])
    ] AS images
    FROM records
)
SELECT source_table, kafka_partition, kafka_offset, appended_at,
    envelope ->> 'op' AS op,
    images[1] AS old_row,
    images[2] AS new_row,
    if(op = 'd', old_row, new_row) AS image,
    coalesce(op IN ('r', 'c', 'u', 'd') AND image['id'] IS NOT NULL, false) AS usable,
    CASE WHEN json_type(envelope, '$.source.ts_ms') IN ('BIGINT', 'UBIGINT') THEN
        epoch_ms((envelope ->> '$.source.ts_ms')::BIGINT)
    END AS committed_at,
    coalesce(committed_at, appended_at) AS changed_at
FROM images
