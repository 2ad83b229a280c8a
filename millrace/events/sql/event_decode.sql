-- uses: decoded_events
SELECT * EXCLUDE (payload, appended_at), event_id IS NOT NULL AND occurred_at IS NOT NULL AS accepted
FROM decoded_events
