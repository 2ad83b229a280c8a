SELECT topic, record_key, count(*) AS key_rows, sum(count(*)) OVER (PARTITION BY topic)::BIGINT AS topic_rows
FROM event_records
WHERE record_key IS NOT NULL
GROUP BY topic, record_key
