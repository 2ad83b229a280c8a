"""Run streaming jobs to completion on a dataset directory. Each writes to a scratch warehouse and reads it back."""

import logging
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from millrace import tables
from millrace.cdc.decode import CUSTOMERS, ORDERS, SNAPSHOT_PARTITION, ChangeLog
from millrace.events.flow import reconcile_records
from millrace.events.serving import with_payload_json
from millrace.marts.customers import LiveCustomerOrders
from millrace.marts.events import LiveEventHourly
from millrace.schemas import CHANGE_POSITION, EVENT_POSITION
from millrace.session import run_concurrently
from millrace.sources.datasets import read_dataset, stream_dataset
from millrace.sources.topics import stream_record_files
from millrace.storage.dated import DatePartitionedTable
from millrace.storage.keyed import KeyedTable
from millrace.storage.scratch import scratch_folder
from millrace.storage.warehouse import Warehouse
from millrace.streaming import activity, checkouts, ingest, marts
from millrace.streaming.runner import finish

STOPPED_AT = datetime(2026, 3, 23, tzinfo=UTC)

_log = logging.getLogger(__name__)


def _split_conditions(cutoff: datetime) -> list[Column]:
    return [col("appended_at") < cutoff, col("appended_at") >= cutoff]


def _ingest_events(
    spark: SparkSession, data_dir: str
) -> tuple[KeyedTable, DatePartitionedTable]:
    warehouse = Warehouse.scratch(spark)
    serving = tables.events_realtime(warehouse)
    history = tables.event_history(warehouse)
    records = stream_dataset(spark, data_dir, "event_records")
    finish(
        ingest.start_event_ingest(
            records, serving, history, warehouse.progress("events")
        )
    )
    return serving, history


def event_flow_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source records against the history and serving tables, per topic and hour."""
    report = reconcile_records(
        read_dataset(spark, data_dir, "event_records"), *_ingest_events(spark, data_dir)
    )
    _log.info(
        "The event flow reconciliation %s", "passed" if report.passed else "failed"
    )
    return report.results.drop("lost_count")


def events_to_serving_and_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all events and return the serving table with each event's history row count."""
    serving, history = _ingest_events(spark, data_dir)
    history_counts = (
        history.read().groupBy("event_id").agg(count("*").alias("history_rows"))
    )
    return (
        serving.read()
        .join(history_counts, "event_id", "left")
        .fillna(0, "history_rows")
    )


def events_ingest_restart(
    spark: SparkSession, data_dir: str, stopped_at: datetime = STOPPED_AT
) -> DataFrame:
    """Return the history after three ingest runs: up to `stopped_at`, on the remaining data, and with no new data."""
    warehouse = Warehouse.scratch(spark)
    input_dir = str(scratch_folder(spark, "inbox"))
    serving = tables.events_realtime(warehouse)
    history = tables.event_history(warehouse)

    def run_ingest() -> None:
        records = stream_record_files(spark, input_dir)
        finish(
            ingest.start_event_ingest(
                records, serving, history, warehouse.progress("events")
            )
        )

    for condition in _split_conditions(stopped_at):
        read_dataset(spark, data_dir, "event_records").filter(condition).write.parquet(
            input_dir, mode="append"
        )
        run_ingest()
    run_ingest()
    return with_payload_json(history.read().drop("load_id"))


def _ingest_log(
    spark: SparkSession, data_dir: str, log: ChangeLog, table: KeyedTable
) -> DataFrame:
    records = stream_dataset(spark, data_dir, log.records)
    finish(
        ingest.start_change_ingest(
            records, log, table, table.warehouse.progress(log.table)
        )
    )
    return table.read()


def orders_cdc_to_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the orders change log and return the current-state table."""
    return _ingest_log(
        spark, data_dir, ORDERS, tables.orders_current(Warehouse.scratch(spark))
    )


def customers_cdc_to_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the customers change log and return the current-state table."""
    return _ingest_log(
        spark, data_dir, CUSTOMERS, tables.customers_current(Warehouse.scratch(spark))
    )


def cdc_ingest_restart(
    spark: SparkSession, data_dir: str, stopped_at: datetime = STOPPED_AT
) -> DataFrame:
    """Return both current-state tables after a restart at `stopped_at`, with the run that wrote each row."""
    warehouse = Warehouse.scratch(spark)
    targets = [
        (ORDERS, tables.orders_current(warehouse)),
        (CUSTOMERS, tables.customers_current(warehouse)),
    ]

    def ingest_twice(log: ChangeLog, table: KeyedTable) -> DataFrame:
        input_dir = str(scratch_folder(spark, "inbox"))
        checkpoint_dir = warehouse.progress(log.table)
        for run_no, condition in enumerate(_split_conditions(stopped_at), start=1):
            read_dataset(spark, data_dir, log.records).filter(condition).write.parquet(
                input_dir, mode="append"
            )
            finish(
                ingest.start_change_ingest(
                    stream_record_files(spark, input_dir),
                    log,
                    table,
                    checkpoint_dir,
                    run_no=run_no,
                )
            )
        active_rows = table.state().filter(~col("deleted"))
        return active_rows.select(
            lit(log.table).alias("source_table"),
            "id",
            "status",
            *CHANGE_POSITION,
            "run_no"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(ingest_twice, *target) for target in targets)
        ),
    )


def cdc_snapshot_then_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both current-state tables after applying their snapshots and change logs, with each row's origin."""
    warehouse = Warehouse.scratch(spark)
    targets = [
        (ORDERS, tables.orders_current(warehouse)),
        (CUSTOMERS, tables.customers_current(warehouse)),
    ]
    origin = (
        when(col("kafka_partition") == SNAPSHOT_PARTITION, "snapshot")
        .otherwise("log")
        .alias("origin")
    )

    def load_table(log: ChangeLog, table: KeyedTable) -> DataFrame:
        read_snapshot = partial(read_dataset, spark, data_dir, log.extract)
        records = stream_dataset(spark, data_dir, log.records)
        finish(
            ingest.start_snapshot_then_log(
                read_snapshot, records, log, table, warehouse.progress(log.table)
            )
        )
        active_rows = table.state().filter(~col("deleted"))
        return active_rows.select(
            lit(log.table).alias("source_table"), "id", origin, *log.values
        )

    orders, customers = run_concurrently(
        spark, *(partial(load_table, *target) for target in targets)
    )
    combined = orders.unionByName(customers, allowMissingColumns=True)
    return combined.select(
        "source_table",
        "id",
        "origin",
        "status",
        "customer_id",
        "amount",
        "email",
        "full_name",
    )


def event_quarantine_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run strict ingestion and return the quarantined records with their data contract violations."""
    warehouse = Warehouse.scratch(spark)
    output = tables.valid_events(warehouse)
    quarantine = tables.quarantine(warehouse)
    records = stream_dataset(spark, data_dir, "event_records")
    finish(
        ingest.start_strict_ingest(
            records, output, quarantine, warehouse.progress("strict-events")
        )
    )
    return quarantine.read().drop("load_id")


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events deduplicated by ID for append-only consumers."""
    warehouse = Warehouse.scratch(spark)
    output = tables.unique_events(warehouse)
    records = stream_dataset(spark, data_dir, "event_records")
    finish(
        ingest.start_event_dedup(records, output, warehouse.progress("unique-events"))
    )
    return output.read().drop("load_id")


def stream_event_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly event mart, built incrementally from the event stream."""
    warehouse = Warehouse.scratch(spark)
    live = LiveEventHourly.of(warehouse)
    records = stream_dataset(spark, data_dir, "event_records")
    finish(marts.start_event_hourly(records, live, warehouse.progress("event-hourly")))
    return live.mart.read()


def stream_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer mart, built incrementally from the order and customer change logs."""
    warehouse = Warehouse.scratch(spark)
    live = LiveCustomerOrders.of(warehouse)
    orders, customers = (
        stream_dataset(spark, data_dir, log.records) for log in (ORDERS, CUSTOMERS)
    )
    finish(
        marts.start_customer_orders(
            orders, customers, live, warehouse.progress("customer-orders")
        )
    )
    return live.mart.read()


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize user activity with a 30-minute inactivity gap."""
    warehouse = Warehouse.scratch(spark)
    spans = activity.activity_spans(warehouse)
    records = stream_dataset(spark, data_dir, "event_records")
    finish(
        activity.start_activity_spans(records, spans, warehouse.progress("sessions"))
    )
    return activity.sessions(spans.read())


def stream_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each component's error rate over sliding five-minute windows."""
    warehouse = Warehouse.scratch(spark)
    windows = activity.log_windows(warehouse)
    records = stream_dataset(spark, data_dir, "event_records")
    finish(
        activity.start_log_windows(records, windows, warehouse.progress("error-rate"))
    )
    return activity.error_rates(windows.read())


def stream_checkout_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all checkouts enriched with customer email and status."""
    warehouse = Warehouse.scratch(spark)
    output = checkouts.enriched_checkouts(warehouse)
    records = stream_dataset(spark, data_dir, "event_records")
    read_customers = partial(read_dataset, spark, data_dir, CUSTOMERS.extract)
    finish(
        checkouts.start_checkout_enrichment(
            records, read_customers, output, warehouse.progress("checkouts")
        )
    )
    return output.read().drop(*EVENT_POSITION, "load_id")


def stream_checkout_order_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return checkouts joined to their resulting orders, including unmatched checkouts."""
    warehouse = Warehouse.scratch(spark)
    target = checkouts.CheckoutMatches.of(warehouse)
    events, orders = (
        stream_dataset(spark, data_dir, name)
        for name in ("event_records", ORDERS.records)
    )
    finish(
        checkouts.start_checkout_matching(
            events, orders, target, warehouse.progress("checkout-orders")
        )
    )
    return target.matches.read()
