-- uses: decoded_events
SELECT * FROM decoded_events WHERE event_id IS NOT NULL AND occurred_at IS NOT NULL
