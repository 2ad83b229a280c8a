"""Streaming jobs that ingest topic records into tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from millrace.cdc.decode import ChangeLog
from millrace.cdc.state import apply_changes, apply_snapshot
from millrace.events import contract
from millrace.events.codec import accepted_events, decode_events
from millrace.events.delivery import WATERMARK_DELAY
from millrace.events.history import history_rows
from millrace.events.serving import to_serving_rows
from millrace.schemas import EVENT_POSITION, RECORD_POSITION
from millrace.storage.dated import DatePartitionedTable
from millrace.storage.keyed import KeyedTable
from millrace.storage.paths import SharedPath
from millrace.storage.scratch import kept
from millrace.storage.warehouse import Table
from millrace.streaming.repeats import deduplicate_stream
from millrace.streaming.runner import MicroBatch, append_idempotently, start_job


def start_event_ingest(
    records: DataFrame,
    serving: KeyedTable,
    history: DatePartitionedTable,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append every accepted event to the history table and upsert it into the serving table.

    The two writes do not share a transaction. Both are idempotent, so the tables are consistent again once
    an interrupted batch is retried. The watermark drops no rows: it only reports event-time progress in
    the query's metrics.
    """
    events = accepted_events(records).withWatermark(
        "occurred_at", f"{WATERMARK_DELAY} microseconds"
    )

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with kept(batch_df):
            append_idempotently(history, history_rows(batch_df), batch, EVENT_POSITION)
            serving.upsert(to_serving_rows(batch_df))

    return start_job(events, write_batch, [serving, history], checkpoint_dir, interval)


def start_change_ingest(
    records: DataFrame,
    log: ChangeLog,
    table: KeyedTable,
    checkpoint_dir: str,
    interval: str | None = None,
    *,
    run_no: int | None = None,
) -> StreamingQuery:
    """Apply a change log to its current-state table. `run_no` is stored with every row that this run writes."""
    return start_job(
        records,
        lambda df, _: apply_changes(df, log, table, run_no),
        [table],
        checkpoint_dir,
        interval,
    )


def start_snapshot_then_log(
    read_snapshot: Callable[[], DataFrame],
    records: DataFrame,
    log: ChangeLog,
    table: KeyedTable,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Load the source table's initial snapshot, unless an earlier run completed it, then stream its change log."""
    snapshot_marker = (
        SharedPath(records.sparkSession, checkpoint_dir) / "snapshot-finished"
    )
    if not snapshot_marker.exists():
        apply_snapshot(read_snapshot(), table)
        snapshot_marker.touch()
    return start_change_ingest(records, log, table, checkpoint_dir, interval)


def start_strict_ingest(
    records: DataFrame,
    output: Table,
    quarantine: Table,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append events that satisfy the data contract to `output`, and all other records to `quarantine`."""

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with kept(
            contract.with_reasons(contract.filter_needs_validation(batch_df))
        ) as checked_df:
            valid_df = checked_df.filter(col("reasons").isNull()).drop("reasons")
            append_idempotently(
                quarantine, checked_df.dropna(subset="reasons"), batch, RECORD_POSITION
            )
            append_idempotently(
                output,
                decode_events(
                    contract.filter_fast_path_valid(batch_df).union(valid_df)
                ),
                batch,
                EVENT_POSITION,
            )

    return start_job(
        records, write_batch, [output, quarantine], checkpoint_dir, interval
    )


def start_event_dedup(
    records: DataFrame, output: Table, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append the first delivery of each event ID and drop later duplicates.

    A retry may arrive days later, so IDs never expire: the state grows by one ID per event.
    """
    events = accepted_events(records, ["event_type", "producer"]).drop("appended_at")
    unique_events = deduplicate_stream(events, ["event_id"])

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        append_idempotently(output, batch_df, batch, ["event_id"])

    return start_job(
        unique_events, write_batch, [output], checkpoint_dir, interval, stateful=True
    )
