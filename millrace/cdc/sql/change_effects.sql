-- What each usable change does to each id that it sets or removes.
-- uses: decoded_changes
SELECT source_table, kafka_partition, kafka_offset, appended_at, changed_at, false AS deleted, new_row.*
FROM decoded_changes
WHERE usable AND op <> 'd'
UNION ALL BY NAME
SELECT source_table, kafka_partition, kafka_offset, appended_at, changed_at, true AS deleted, old_row.id
FROM decoded_changes
WHERE usable AND (op = 'd' OR op = 'u' AND old_row.id <> new_row.id)
