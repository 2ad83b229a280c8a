"""The event serving table, with one row per event id.

Producer retries can deliver an id many times. Deduplication keeps the entire row at the highest log
position, regardless of event time, so the result is independent of batch boundaries and row order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from millrace.events.codec import EVENT_FIELDS, accepted_events
from millrace.functions.json import canonical_json
from millrace.functions.times import to_utc_ntz
from millrace.operators.keyed import compare_rows, latest_per_key
from millrace.schemas import EVENT_POSITION
from millrace.storage.keyed import KeyedTable


def get_latest_deliveries(events: DataFrame) -> DataFrame:
    """Deduplicate by event id, keeping the row at the highest log position."""
    return latest_per_key(events, ["event_id"], EVENT_POSITION)


def with_payload_json(events: DataFrame) -> DataFrame:
    """Replace the `payload` map, if present, with its canonical JSON in `payload_json`."""
    if "payload" not in events.columns:
        return events
    serialized = events.withColumn("payload", canonical_json(col("payload")))
    return serialized.withColumnRenamed("payload", "payload_json")


def to_serving_rows(events: DataFrame) -> DataFrame:
    """Convert decoded or stored events to the serving schema: UTC `timestamp_ntz` times and a JSON payload."""
    columns = [
        name for name in (*EVENT_FIELDS, *EVENT_POSITION) if name in events.columns
    ]
    ntz_columns = {
        name: to_utc_ntz(col(name))
        for name in ("occurred_at", "ingested_at")
        if name in columns
    }
    return with_payload_json(events.select(*columns).withColumns(ntz_columns))


def get_served_events(
    records: DataFrame, fields: Sequence[str] = tuple(EVENT_FIELDS)
) -> DataFrame:
    """Return the serving rows that ingesting these records would produce."""
    return to_serving_rows(get_latest_deliveries(accepted_events(records, fields)))


def rebuild_serving(history: DataFrame, serving_table: KeyedTable) -> None:
    """Rebuild a lost or corrupted serving table from the history."""
    serving_table.replace(get_latest_deliveries(to_serving_rows(history)))


def upsert_events(records: DataFrame, serving_table: KeyedTable) -> None:
    """Upsert a batch of records. Replayed and out-of-order batches are safe to apply."""
    serving_table.upsert(to_serving_rows(accepted_events(records)))


def merge_events(records: DataFrame, serving_table: KeyedTable) -> DataFrame:
    """Run `upsert_events` and return the merged table with each row's `merge_action`."""
    previous_positions = serving_table.read().select("event_id", *EVENT_POSITION)
    upsert_events(records, serving_table)
    difference = col("difference")
    action = (
        when(difference == "insert", "inserted")
        .when(difference == "update", "updated")
        .otherwise("kept")
    )
    compared = compare_rows(
        previous_positions, serving_table.read(), ["event_id"], EVENT_POSITION
    )
    return compared.select("event_id", action.alias("merge_action"), "new.*")
