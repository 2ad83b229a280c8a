WITH records AS (
    SELECT DISTINCT topic, kafka_partition, kafka_offset,
        CASE WHEN try(json_type(record_value)) = 'OBJECT' THEN record_value END AS event,
        ['event_id', 'event_type', 'event_version', 'producer', 'occurred_at', 'ingested_at',
         'correlation_id', 'partition_key', 'payload'] AS declared
    FROM event_records
    WHERE topic IN ('app.python.events.v1', 'app.php.events.v1')
), names AS (
    SELECT *, unnest(CASE WHEN event IS NULL THEN ['$'] ELSE list_distinct(declared || json_keys(event)) END)
        AS field_name
    FROM records
), fields AS (
    SELECT *, json_extract(event, '/' || field_name) AS value, value ->> '$' AS text FROM names
)
SELECT topic, kafka_partition, kafka_offset, field_name,
    CASE
        WHEN event IS NULL THEN 'json'
        WHEN NOT list_contains(declared, field_name) THEN 'additional'
        WHEN NOT list_contains(json_keys(event), field_name) THEN 'required'
        WHEN field_name = 'event_version' THEN if(value::VARCHAR IN ('1', '1.0'), NULL, 'const')
        WHEN field_name = 'producer' THEN if(text IN ('python-generator', 'php-generator'), NULL, 'enum')
        WHEN field_name = 'payload' THEN
            if(json_type(value) = 'OBJECT' AND list_has_all(['VARCHAR'], json_type(value, '$.*')), NULL, 'type')
        WHEN json_type(value) IS DISTINCT FROM 'VARCHAR' THEN 'type'
        WHEN field_name IN ('event_id', 'correlation_id') THEN
            if(regexp_full_match(text, '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}'), NULL, 'format')
        WHEN field_name IN ('occurred_at', 'ingested_at') THEN
            if(regexp_full_match(text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)')
               AND try_cast(text AS TIMESTAMPTZ) IS NOT NULL, NULL, 'format')
        WHEN length(text) NOT BETWEEN 1 AND 100 THEN 'length'
    END AS rule
FROM fields
WHERE rule IS NOT NULL
