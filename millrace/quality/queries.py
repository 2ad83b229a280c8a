"""Data quality jobs over a dataset directory. Jobs that write tables use a scratch warehouse."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millrace import tables
from millrace.cdc.decode import CUSTOMERS, ORDERS, ChangeLog
from millrace.cdc.queries import customers_current, orders_current
from millrace.cdc.state import apply_changes
from millrace.events.codec import accepted_events
from millrace.events.serving import get_latest_deliveries, get_served_events
from millrace.marts.customers import customer_orders
from millrace.marts.events import MART_FIELDS, event_hourly
from millrace.marts.staging import stg_customers, stg_events, stg_orders
from millrace.quality import model_tests, profile, reconcile, scan
from millrace.schemas import EVENT_POSITION
from millrace.session import run_concurrently
from millrace.sources.datasets import read_dataset
from millrace.storage.keyed import KeyedTable
from millrace.storage.scratch import checkpoint
from millrace.storage.warehouse import Warehouse

SCANNED_AT = datetime(2026, 3, 30, 0, 7, tzinfo=UTC)


def _serving_rows(
    spark: SparkSession, data_dir: str, event_fields: Sequence[str]
) -> dict[str, DataFrame]:
    return {
        "events_realtime": get_served_events(
            read_dataset(spark, data_dir, "event_records"), event_fields
        ),
        "orders_current": orders_current(spark, data_dir),
        "customers_current": customers_current(spark, data_dir),
    }


def serving_quality_scan(
    spark: SparkSession, data_dir: str, scanned_at: datetime = SCANNED_AT
) -> DataFrame:
    """Run all quality checks on the three serving tables and return the persisted results."""
    serving_dfs = _serving_rows(spark, data_dir, ["producer"])
    return scan.scan_serving_tables(
        serving_dfs, scanned_at, tables.scan_results(Warehouse.scratch(spark))
    ).results


def serving_width_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report serving table values that exceed their column's declared width."""
    return scan.width_violations(
        _serving_rows(spark, data_dir, list(scan.TEXT_WIDTHS["events_realtime"]))
    )


def model_test_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows and values that fail the model tests."""
    serving_dfs = _serving_rows(spark, data_dir, MART_FIELDS)
    checkpoint_actions = [
        partial(checkpoint, df.drop(*EVENT_POSITION)) for df in serving_dfs.values()
    ]
    relations = dict(zip(serving_dfs, run_concurrently(spark, *checkpoint_actions)))
    relations["stg_events"] = stg_events(relations["events_realtime"])
    relations["fct_event_hourly"] = event_hourly(relations["stg_events"])
    relations["dim_customer_orders"] = customer_orders(
        stg_customers(relations["customers_current"]),
        stg_orders(relations["orders_current"]),
    )
    return model_tests.list_failures(relations)


def orders_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that differ between the source and the serving table."""
    source_df = read_dataset(spark, data_dir, ORDERS.extract)
    return reconcile.row_differences(
        source_df, orders_current(spark, data_dir), ORDERS.values
    )


def customers_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers that differ between the source and the serving table."""
    source_df = read_dataset(spark, data_dir, CUSTOMERS.extract)
    return reconcile.row_differences(
        source_df, customers_current(spark, data_dir), CUSTOMERS.values
    )


def _repair(
    spark: SparkSession, data_dir: str, change_log: ChangeLog, table: KeyedTable
) -> DataFrame:
    apply_changes(read_dataset(spark, data_dir, change_log.records), change_log, table)
    return reconcile.repair_from_snapshot(
        read_dataset(spark, data_dir, change_log.extract), table
    )


def customers_resnapshot_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resync the customer serving table from a source snapshot and return the applied corrections."""
    return _repair(
        spark, data_dir, CUSTOMERS, tables.customers_current(Warehouse.scratch(spark))
    )


def orders_resnapshot_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resync the order serving table from a source snapshot and return the applied corrections."""
    return _repair(
        spark, data_dir, ORDERS, tables.orders_current(Warehouse.scratch(spark))
    )


def history_quality_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the event checks for each date in the history to identify when bad data arrived."""
    return profile.quality_by_date(read_dataset(spark, data_dir, "event_history"))


def freshness_check_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each topic's hourly freshness check over historical data."""
    return profile.replay_freshness(
        accepted_events(read_dataset(spark, data_dir, "event_records"), fields=())
    )


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload keys by event type to detect new keys and schema drift."""
    events_df = accepted_events(
        read_dataset(spark, data_dir, "event_records"), ["event_type", "payload"]
    )
    return profile.profile_payload_keys(get_latest_deliveries(events_df))
