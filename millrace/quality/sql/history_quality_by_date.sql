SELECT event_date, count(*) AS row_count,
    count(DISTINCT event_id) FILTER (copies > 1) AS duplicate_event_ids,
    count(*) - count(ingested_at) AS missing_ingested_at,
    count(*) FILTER (producer NOT IN ('python-generator', 'php-generator')) AS invalid_producers,
    duplicate_event_ids + missing_ingested_at + invalid_producers = 0 AS passed
FROM (SELECT *, count(*) OVER (PARTITION BY event_date, event_id) AS copies FROM event_history)
GROUP BY event_date
