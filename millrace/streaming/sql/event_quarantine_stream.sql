-- uses: event_contract_validate
SELECT topic, kafka_partition, kafka_offset, record_key, record_value, reasons
FROM event_records
JOIN (
    SELECT topic, kafka_partition, kafka_offset,
        array_to_string(list_sort(list(field_name || ':' || rule)), ',') AS reasons
    FROM event_contract_validate
    GROUP BY topic, kafka_partition, kafka_offset
) USING (topic, kafka_partition, kafka_offset)
