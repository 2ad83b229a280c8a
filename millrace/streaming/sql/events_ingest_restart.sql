-- uses: accepted_events
SELECT * EXCLUDE (payload, appended_at), occurred_at::DATE AS event_date FROM accepted_events
