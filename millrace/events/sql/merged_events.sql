-- The last delivery of each event in the history and the new records together.
-- uses: history_events, served_events
SELECT *, count(*) OVER (PARTITION BY event_id) = 2 AS in_both
FROM (
    SELECT * EXCLUDE (event_date), true AS from_history FROM history_events
    UNION ALL
    SELECT *, false FROM served_events
)
QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY source_topic DESC, kafka_partition DESC, kafka_offset DESC, from_history DESC
) = 1
