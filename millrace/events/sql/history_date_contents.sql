-- What compaction must leave unchanged.
-- uses: history_rows
SELECT event_date, count(*) AS row_count, count(DISTINCT event_id) AS event_count,
    min(occurred_at) AS first_occurred_at, max(occurred_at) AS last_occurred_at
FROM history_rows
GROUP BY event_date
