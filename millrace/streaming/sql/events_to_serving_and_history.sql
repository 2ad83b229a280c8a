-- uses: served_events, accepted_events
SELECT * EXCLUDE (payload)
FROM served_events JOIN (SELECT event_id, count(*) AS history_rows FROM accepted_events GROUP BY event_id)
    USING (event_id)
