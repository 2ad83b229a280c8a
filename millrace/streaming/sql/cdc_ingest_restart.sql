-- uses: last_effects
SELECT source_table, id, status, kafka_partition, kafka_offset, if(appended_at < TIMESTAMP '2026-03-23', 1, 2) AS run_no
FROM last_effects
WHERE NOT deleted
