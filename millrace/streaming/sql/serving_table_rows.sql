-- uses: served_events
SELECT * EXCLUDE (payload) FROM served_events
