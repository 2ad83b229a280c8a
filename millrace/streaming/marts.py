"""Streaming jobs that update the marts incrementally instead of waiting for the hourly build."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from millrace.cdc.decode import CUSTOMERS, ORDERS, decode_mutations
from millrace.events.codec import accepted_events
from millrace.events.serving import to_serving_rows
from millrace.marts.customers import LiveCustomerOrders
from millrace.marts.events import MART_FIELDS, LiveEventHourly
from millrace.marts.staging import stg_events
from millrace.storage.scratch import kept
from millrace.streaming.runner import MicroBatch, start_job


def start_event_hourly(
    records: DataFrame,
    live: LiveEventHourly,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the hourly event mart so that it matches a full rebuild.

    A windowed count cannot retract an event when a redelivery moves it to another hour. The job therefore
    keeps no state in Spark and looks up the superseded delivery in the mart's own tables.
    """
    events = stg_events(to_serving_rows(accepted_events(records, MART_FIELDS)))

    def write_batch(batch_df: DataFrame, _: MicroBatch) -> None:
        live.add(batch_df)

    return start_job(
        events, write_batch, [live.mart, live.hours.members], checkpoint_dir, interval
    )


def start_customer_orders(
    order_records: DataFrame,
    customer_records: DataFrame,
    live: LiveCustomerOrders,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep the customer mart consistent with a full rebuild. One job reads both logs to ensure a single writer."""
    orders = decode_mutations(order_records, ORDERS).withColumn("is_order", lit(True))
    customers = decode_mutations(customer_records, CUSTOMERS).withColumn(
        "is_order", lit(False)
    )

    def write_batch(batch_df: DataFrame, _: MicroBatch) -> None:
        with kept(batch_df):
            live.apply(batch_df.filter("is_order"), batch_df.filter("NOT is_order"))

    changes = orders.unionByName(customers, allowMissingColumns=True)
    targets = [live.mart, live.customers, live.orders.members, live.orders.totals]
    return start_job(changes, write_batch, targets, checkpoint_dir, interval)
