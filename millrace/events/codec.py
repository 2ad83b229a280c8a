"""Encode and decode events as JSON records.

Decoding is lenient: malformed input yields nulls and never fails a job. See `contract` for strict validation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from millrace.functions.json import (
    INSTANT,
    INT,
    TEXT,
    TEXT_MAP,
    to_compact_json,
    sort_map_by_key,
)
from millrace.operators.parse import with_json_fields
from millrace.schemas import EVENT_POSITION

# The topics that carry version 1 events.
EVENT_TOPICS = ("app.python.events.v1", "app.php.events.v1")

# Event fields, in serialisation order.
EVENT_FIELDS = {
    "event_id": TEXT,
    "event_type": TEXT,
    "event_version": INT,
    "producer": TEXT,
    "occurred_at": INSTANT,
    "ingested_at": INSTANT,
    "correlation_id": TEXT,
    "partition_key": TEXT,
    "payload": TEXT_MAP,
}


def subscribed(records: DataFrame) -> DataFrame:
    """Keep records whose topic exactly matches one of `EVENT_TOPICS`."""
    return records.filter(col("topic").isin(*EVENT_TOPICS))


def is_accepted() -> Column:
    """Check the only two ingestion requirements: an id for serving and an event time for partitioning."""
    return col("event_id").isNotNull() & col("occurred_at").isNotNull()


def decode_events(
    records: DataFrame, fields: Sequence[str] = tuple(EVENT_FIELDS)
) -> DataFrame:
    """Decode each record from the event topics into its event fields, Kafka position and `appended_at`.

    Parsing is the most expensive step of most jobs, so request only the `fields` the job needs; `event_id`
    and `occurred_at` are always parsed.
    """
    selected_fields = {
        name: field
        for name, field in EVENT_FIELDS.items()
        if name in ("event_id", "occurred_at", *fields)
    }
    decoded = with_json_fields(subscribed(records), "record_value", selected_fields)
    return decoded.withColumnRenamed("topic", "source_topic").select(
        *selected_fields, *EVENT_POSITION, "appended_at"
    )


def accepted_events(
    records: DataFrame, fields: Sequence[str] = tuple(EVENT_FIELDS)
) -> DataFrame:
    """Return the decoded events accepted for ingestion, including retries and duplicate reads."""
    return decode_events(records, fields).filter(is_accepted())


def accepted_events_of_type(
    records: DataFrame, event_types: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return accepted events of the given types. A substring prefilter avoids parsing records that cannot match."""
    value = col("record_value")
    may_match = value.contains("\\")
    for event_type in event_types:
        may_match |= value.contains(event_type)
    events = accepted_events(records.filter(may_match), ["event_type", *fields])
    return events.filter(col("event_type").isin(*event_types))


def encode_events(events: DataFrame) -> DataFrame:
    """Encode events as records for their source topics, keyed by `partition_key`. Round-trips with `decode_events`."""
    fields = [
        sort_map_by_key(col(name)).alias(name) if name == "payload" else name
        for name in EVENT_FIELDS
    ]
    return events.select(
        col("source_topic").alias("topic"),
        col("partition_key").alias("record_key"),
        to_compact_json(struct(*fields)).alias("record_value"),
    )
