"""CDC jobs over a folder of datasets. Jobs that write tables use a scratch warehouse."""

from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace import tables
from millrace.cdc import decode, feeds, health, state, timeline
from millrace.cdc.decode import CHANGE_LOGS, CUSTOMERS, ORDERS, ChangeLog
from millrace.sources.datasets import read_dataset
from millrace.sources.topics import write_topic_folders
from millrace.storage.scratch import scratch_folder
from millrace.storage.warehouse import Warehouse


def _changes(spark: SparkSession, data_dir: str, log: ChangeLog) -> DataFrame:
    return decode.decode_valid_changes(read_dataset(spark, data_dir, log.records), log)


def _read_mutations(spark: SparkSession, data_dir: str, log: ChangeLog) -> DataFrame:
    return decode.decode_mutations(read_dataset(spark, data_dir, log.records), log)


def _union_change_logs(build_df: Callable[[ChangeLog], DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, map(build_df, CHANGE_LOGS))


def order_change_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the order change log into typed changes, flagging invalid ones."""
    return decode.flatten_changes(read_dataset(spark, data_dir, ORDERS.records), ORDERS)


def customer_change_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the customer change log into typed changes, flagging invalid ones."""
    return decode.flatten_changes(
        read_dataset(spark, data_dir, CUSTOMERS.records), CUSTOMERS
    )


def orders_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current orders from the full change log in one batch."""
    return state.get_current_rows(read_dataset(spark, data_dir, ORDERS.records), ORDERS)


def customers_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current customers from the full change log in one batch."""
    return state.get_current_rows(
        read_dataset(spark, data_dir, CUSTOMERS.records), CUSTOMERS
    )


def orders_as_of(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2026, 3, 16, tzinfo=UTC),
) -> DataFrame:
    """Reconstruct the orders table as of the given timestamp."""
    return state.get_rows_as_of(
        read_dataset(spark, data_dir, ORDERS.records), ORDERS, as_of
    )


def orders_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    saved_at: datetime = datetime(2026, 3, 23, tzinfo=UTC),
    overlap: timedelta = timedelta(days=1),
) -> DataFrame:
    """Merge an overlapping batch into the saved order state and return the merge action for each order."""
    records = read_dataset(spark, data_dir, ORDERS.records)
    arrival_time = col("appended_at")
    table = tables.orders_current(Warehouse.scratch(spark))
    state.apply_changes(records.filter(arrival_time < saved_at), ORDERS, table)
    return state.merge_changes(
        records.filter(arrival_time >= saved_at - overlap), ORDERS, table
    )


def order_changelog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order changes as insert, retract, update and delete rows."""
    return feeds.to_retraction_rows(_changes(spark, data_dir, ORDERS))


def cdc_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the append-only audit table from both change logs."""
    audit = tables.change_audit(Warehouse.scratch(spark))
    feeds.append_audit(
        _union_change_logs(
            lambda log: feeds.to_audit_rows(_changes(spark, data_dir, log), log)
        ),
        audit,
    )
    return audit.read()


def source_snapshot_to_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert both source tables to snapshot records and write them to one folder per topic."""
    records = _union_change_logs(
        lambda log: feeds.to_snapshot_records(
            read_dataset(spark, data_dir, log.extract), log
        )
    )
    written_records = write_topic_folders(
        records, str(scratch_folder(spark, "topics") / "snapshot")
    )
    return written_records.select(
        "topic", "id", "op", "record_key", "after_json", "kafka_partition"
    )


def customer_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each customer with its validity period (SCD Type 2)."""
    return timeline.build_version_history(
        _read_mutations(spark, data_dir, CUSTOMERS), CUSTOMERS
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transitions between each pair of order statuses."""
    return timeline.count_status_transitions(_changes(spark, data_dir, ORDERS))


def daily_order_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the end-of-day order count and total amount per status."""
    return timeline.compute_daily_balance(_read_mutations(spark, data_dir, ORDERS))


def orders_with_customer_at_creation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order with its customer's status and email as of the order's creation time."""
    orders = read_dataset(spark, data_dir, ORDERS.extract)
    return timeline.with_customer_at_creation(
        orders, _read_mutations(spark, data_dir, CUSTOMERS)
    )


def order_change_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order changes that indicate an earlier change was lost or replayed."""
    return health.find_inconsistent_changes(_changes(spark, data_dir, ORDERS), ORDERS)


def customer_change_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer changes that indicate an earlier change was lost or replayed."""
    return health.find_inconsistent_changes(
        _changes(spark, data_dir, CUSTOMERS), CUSTOMERS
    )


def cdc_capture_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly change volume and the lag from database commit to topic arrival."""
    lags = _union_change_logs(
        lambda log: health.compute_capture_lags(_changes(spark, data_dir, log), log)
    )
    return health.aggregate_hourly_capture_lag(lags)
