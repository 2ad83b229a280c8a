"""Model queries over a dataset directory. Queries that write tables or views use a scratch warehouse."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from millrace import tables
from millrace.cdc.decode import CUSTOMERS, ORDERS, decode_mutations
from millrace.cdc.queries import customers_current, orders_current
from millrace.cdc.state import apply_changes, get_latest_mutations
from millrace.events.codec import accepted_events
from millrace.events.serving import (
    upsert_events,
    get_latest_deliveries,
    get_served_events,
    to_serving_rows,
)
from millrace.marts import customers, events, lineage, staging
from millrace.sources.datasets import read_dataset
from millrace.storage.warehouse import Warehouse


def stg_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging view of served events with their producer latency."""
    table = tables.events_realtime(Warehouse.scratch(spark))
    upsert_events(read_dataset(spark, data_dir, "event_records"), table)
    return staging.stg_events.publish(table)


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging view of current orders, with columns renamed for the marts."""
    table = tables.orders_current(Warehouse.scratch(spark))
    apply_changes(read_dataset(spark, data_dir, ORDERS.records), ORDERS, table)
    return staging.stg_orders.publish(table)


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging view of current customers, with columns renamed for the marts."""
    table = tables.customers_current(Warehouse.scratch(spark))
    apply_changes(read_dataset(spark, data_dir, CUSTOMERS.records), CUSTOMERS, table)
    return staging.stg_customers.publish(table)


def fct_event_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the hourly event volume and latency mart from raw records."""
    served_events = get_served_events(
        read_dataset(spark, data_dir, "event_records"), events.MART_FIELDS
    )
    mart = tables.fct_event_hourly(Warehouse.scratch(spark))
    mart.replace(events.event_hourly(staging.stg_events(served_events)))
    return mart.read()


def fct_event_hourly_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly mart from history, apply the new records, and return it with its previous counts."""
    live = events.LiveEventHourly.of(Warehouse.scratch(spark))
    live.rebuild(
        staging.stg_events(
            to_serving_rows(
                get_latest_deliveries(read_dataset(spark, data_dir, "event_history"))
            )
        )
    )
    previous_mart = live.mart.read()
    incoming_events = accepted_events(
        read_dataset(spark, data_dir, "event_records"), events.MART_FIELDS
    )
    live.add(staging.stg_events(to_serving_rows(incoming_events)))
    return events.with_previous_counts(live.mart.read(), previous_mart)


def events_by_producer(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2026, 3, 30, tzinfo=UTC),
) -> DataFrame:
    """Count served events per producer, overall and in the hour ending at `as_of`."""
    served_events = get_served_events(
        read_dataset(spark, data_dir, "event_records"), ["producer", "ingested_at"]
    )
    return events.count_by_producer(served_events, as_of)


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate current orders by customer ID, including IDs with no matching customer."""
    return customers.summarise_orders(
        staging.stg_orders(orders_current(spark, data_dir))
    )


def dim_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the mart of customers and their order totals from both CDC logs."""
    staged_customers = staging.stg_customers(customers_current(spark, data_dir))
    mart = tables.dim_customer_orders(Warehouse.scratch(spark))
    mart.replace(
        customers.customer_orders(
            staged_customers, staging.stg_orders(orders_current(spark, data_dir))
        )
    )
    return mart.read()


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current orders excluded from the customer mart, with the reason for each."""
    latest_customers = get_latest_mutations(
        decode_mutations(read_dataset(spark, data_dir, CUSTOMERS.records), CUSTOMERS)
    )
    return customers.find_orphan_orders(
        staging.stg_orders(orders_current(spark, data_dir)), latest_customers
    )


def model_lineage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workspace model's downstream models, which a failed test or a change would block."""
    return lineage.downstream_models(read_dataset(spark, data_dir, "workspace_files"))
