-- The forecast to beat: each type's mean hourly volume over the two weeks before.
-- uses: history_rows
SELECT event_type, count(DISTINCT event_id) / 336 AS predicted_count
FROM history_rows
WHERE occurred_at >= TIMESTAMP '2026-03-02' AND occurred_at < TIMESTAMP '2026-03-16'
GROUP BY event_type
