"""Explicit schemas for the input datasets. Millrace never uses schema inference."""

RECORD_SCHEMA = (
    "record_key string, record_value string, topic string, "
    "kafka_partition int, kafka_offset bigint, appended_at timestamp"
)

EVENT_SCHEMA = (
    "event_id string, event_type string, event_version int, producer string, "
    "occurred_at timestamp, ingested_at timestamp, correlation_id string, partition_key string, "
    "payload map<string,string>, source_topic string, kafka_partition int, kafka_offset bigint"
)

HISTORY_SCHEMA = f"{EVENT_SCHEMA}, event_date date"

# Columns that identify a record's log position. A higher position is treated as a later delivery.
RECORD_POSITION = ("topic", "kafka_partition", "kafka_offset")
EVENT_POSITION = ("source_topic", "kafka_partition", "kafka_offset")
CHANGE_POSITION = ("kafka_partition", "kafka_offset")

DATASET_SCHEMAS = {
    "event_records": RECORD_SCHEMA,
    "order_records": RECORD_SCHEMA,
    "customer_records": RECORD_SCHEMA,
    "event_history": HISTORY_SCHEMA,
    "source_orders": (
        "id bigint, customer_id bigint, status string, amount decimal(12,2), "
        "created_at timestamp, updated_at timestamp"
    ),
    "source_customers": (
        "id bigint, email string, full_name string, status string, created_at timestamp, updated_at timestamp"
    ),
    "metric_samples": "metric string, labels map<string,string>, sampled_at timestamp, sample_value double",
    "workspace_files": "path string, content binary, modified_at timestamp",
    "stored_chunks": (
        "chunk_id string, path string, kind string, chunk_index int, "
        "content string, content_hash string, embedding array<float>"
    ),
    "questions": "question_id bigint, question string, max_sources int, embedding array<float>",
    "assistant_requests": (
        "request_id bigint, received_at timestamp, endpoint string, "
        "question_id bigint, sql_text string, model_reply string"
    ),
    "word_vectors": "word string, embedding array<float>",
}
