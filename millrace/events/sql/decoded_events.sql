-- Every record of the event topics with its nine fields; null where a field cannot be read.
WITH objects AS (
    SELECT *, CASE WHEN try(json_type(record_value)) = 'OBJECT' THEN record_value::JSON END AS event
    FROM event_records
    WHERE topic IN ('app.python.events.v1', 'app.php.events.v1')
), texts AS (
    SELECT *, event ->> 'occurred_at' AS occurred_text, event ->> 'ingested_at' AS ingested_text
    FROM objects
), times AS (
    SELECT *, date_trunc('millisecond', try_cast(regexp_extract(
        COLUMNS('(occurred|ingested)_text'),
        '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)$'
    ) AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS "\1_at"
    FROM texts
)
SELECT
    event ->> 'event_id' AS event_id,
    event ->> 'event_type' AS event_type,
    try_cast(regexp_extract(event ->> 'event_version', '^-?\d+$') AS INTEGER) AS event_version,
    event ->> 'producer' AS producer,
    occurred_at,
    ingested_at,
    event ->> 'correlation_id' AS correlation_id,
    event ->> 'partition_key' AS partition_key,
    CASE WHEN json_type(event -> 'payload') = 'OBJECT' THEN
        map(json_keys(event -> 'payload'), event ->> '$.payload.*')
    END AS payload,
    to_json(map_from_entries(list_sort(map_entries(payload))))::VARCHAR AS payload_json,
    topic AS source_topic,
    kafka_partition,
    kafka_offset,
    appended_at AT TIME ZONE 'UTC' AS appended_at
FROM times
