"""Streaming event-time aggregations: user sessions and error rates.

Both jobs deduplicate events and then aggregate in update mode, so a micro-batch writes only the groups that
it changed. A group's count never decreases, so it also serves as the version column for upserts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, unix_micros
from pyspark.sql.streaming import StreamingQuery

from millrace.events import payload
from millrace.events.codec import accepted_events_of_type
from millrace.functions.times import MINUTE, period_number
from millrace.storage.keyed import KeyedTable
from millrace.storage.warehouse import Warehouse
from millrace.streaming.repeats import deduplicate_stream
from millrace.streaming.runner import start_job

SESSION_GAP = 30 * MINUTE


def _start_upserting(
    stream: DataFrame, table: KeyedTable, checkpoint_dir: str, interval: str | None
) -> StreamingQuery:
    return start_job(
        stream,
        lambda batch_df, _: table.upsert(batch_df, unique=True),
        [table],
        checkpoint_dir,
        interval,
        stateful=True,
    )


def activity_spans(warehouse: Warehouse) -> KeyedTable:
    """Return the table of activity per user and 30-minute slot, the input to `sessions`."""
    ddl = (
        "user_key string, slot bigint, started_at timestamp, ended_at timestamp, "
        "event_count bigint, checkout_count bigint"
    )
    return KeyedTable(
        warehouse,
        "analytics.activity_spans",
        ddl,
        ["user_key", "slot"],
        ["event_count"],
        bucketed=False,
    )


def start_activity_spans(
    records: DataFrame,
    table: KeyedTable,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Aggregate user activity into tumbling windows (slots) the length of the session gap; see `sessions`.

    A user's events in one slot always belong to the same session. A late event therefore updates a single slot
    regardless of session length, and a hot user's events are pre-aggregated before the shuffle and spread across slots.
    """
    events = (
        accepted_events_of_type(
            records, [payload.ACTIVITY, payload.CHECKOUT], ["partition_key"]
        )
        .select(
            "event_id",
            "event_type",
            col("partition_key").alias("user_key"),
            "occurred_at",
        )
        .dropna(subset="user_key")
    )
    slot = period_number(col("occurred_at"), SESSION_GAP).alias("slot")
    spans = (
        deduplicate_stream(events, events.columns)
        .groupBy("user_key", slot)
        .agg(
            F.min("occurred_at").alias("started_at"),
            F.max("occurred_at").alias("ended_at"),
            count("*").alias("event_count"),
            count_if(payload.is_type(payload.CHECKOUT)).alias("checkout_count"),
        )
    )
    return _start_upserting(spans, table, checkpoint_dir, interval)


def sessions(spans: DataFrame) -> DataFrame:
    """Merge each user's spans at most `SESSION_GAP` apart into sessions. A user has at most 48 spans per day."""
    user_window = Window.partitionBy("user_key").orderBy("slot")
    idle_micros = unix_micros("started_at") - unix_micros(
        lag("ended_at").over(user_window)
    )
    return (
        spans.withColumn("is_break", idle_micros > SESSION_GAP)
        .withColumn("session", count_if("is_break").over(user_window))
        .groupBy("user_key", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("event_count").alias("event_count"),
            F.sum("checkout_count").alias("checkout_count"),
        )
        .drop("session")
    )


def log_windows(warehouse: Warehouse) -> KeyedTable:
    """Return the table of log counts per component and window, the input to `error_rates`."""
    ddl = (
        "component string, window_start timestamp, log_count bigint, error_count bigint"
    )
    return KeyedTable(
        warehouse,
        "analytics.log_windows",
        ddl,
        ["component", "window_start"],
        ["log_count"],
        bucketed=False,
    )


def start_log_windows(
    records: DataFrame,
    table: KeyedTable,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Count logs and errors per component in five-minute windows that slide every minute."""
    logs = accepted_events_of_type(records, [payload.LOG], ["payload"]).select(
        "event_id",
        "occurred_at",
        *(payload.get_value(key).alias(key) for key in ("component", "level"))
    )
    window = F.window("occurred_at", "5 minutes", "1 minute")
    counts = (
        deduplicate_stream(logs, logs.columns)
        .groupBy("component", window)
        .agg(
            count("*").alias("log_count"),
            count_if(col("level") == "ERROR").alias("error_count"),
        )
    )
    return _start_upserting(
        counts.withColumn("window_start", col("window.start")),
        table,
        checkpoint_dir,
        interval,
    )


def error_rates(window_counts: DataFrame) -> DataFrame:
    """Compute the error rate for each window with at least one error."""
    with_errors = window_counts.filter(col("error_count") > 0)
    return with_errors.withColumn("error_rate", col("error_count") / col("log_count"))
