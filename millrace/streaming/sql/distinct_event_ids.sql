-- uses: accepted_events
SELECT DISTINCT event_id FROM accepted_events
