-- uses: event_decode, event_contract_validate
SELECT * EXCLUDE (accepted)
FROM event_decode
ANTI JOIN (SELECT topic AS source_topic, kafka_partition, kafka_offset FROM event_contract_validate)
    USING (source_topic, kafka_partition, kafka_offset)
