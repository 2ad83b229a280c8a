-- uses: history_rows
SELECT * EXCLUDE (payload) FROM history_rows WHERE event_date BETWEEN DATE '2026-03-09' AND DATE '2026-03-11'
