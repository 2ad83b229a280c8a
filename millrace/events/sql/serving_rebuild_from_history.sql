-- uses: history_events
SELECT * EXCLUDE (payload, event_date) FROM history_events
