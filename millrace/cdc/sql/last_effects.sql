-- uses: change_effects
SELECT *
FROM change_effects
QUALIFY row_number() OVER (PARTITION BY source_table, id ORDER BY kafka_partition DESC, kafka_offset DESC) = 1
