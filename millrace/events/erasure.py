"""Propagate customer deletions to the event history."""

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, max_by, struct

from millrace.cdc.decode import CUSTOMERS, to_mutations, decode_valid_changes
from millrace.events import payload
from millrace.schemas import CHANGE_POSITION
from millrace.storage.dated import DatePartitionedTable
from millrace.storage.scratch import stage


def find_deleted_customers(customer_records: DataFrame) -> DataFrame:
    """Return the `id` of each customer deleted in the CDC log and not reinserted. Id changes are not deletions."""
    changes = to_mutations(
        decode_valid_changes(customer_records, CUSTOMERS), CUSTOMERS, keep=["op"]
    )
    is_deleted = bool_or(col("op") == "d") & max_by("deleted", struct(*CHANGE_POSITION))
    return (
        changes.groupBy("id").agg(is_deleted.alias("gone")).filter("gone").select("id")
    )


def _build_exclusion_filter(ids: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that drops events whose partition key, user id or customer id exactly matches one of `ids`."""

    def exclude_events(events: DataFrame) -> DataFrame:
        for join_key in (
            col("partition_key"),
            payload.get_value("user_id"),
            payload.get_value("customer_id"),
        ):
            events = events.join(ids, join_key == col("erased_id"), "left_anti")
        return events

    return exclude_events


def erase_customers(
    history: DatePartitionedTable, customers: DataFrame
) -> dict[datetime.date, int]:
    """Rewrite the affected partitions without these customers' events. Return the number of rows removed per date.

    The superseded files are no longer part of the table, but stay on disk until the retention job removes
    them; `Warehouse.superseded_folders` lists them. Erasure is not complete until they are removed.
    """
    # Materialise the ids so Spark knows their size and broadcasts them only if they are small enough.
    ids, _ = stage(customers.select(col("id").cast("string").alias("erased_id")))
    events = history.read()
    count_deltas = events.withColumn("n", lit(1)).union(
        _build_exclusion_filter(ids)(events).withColumn("n", lit(-1))
    )
    removed_counts = dict(
        count_deltas.groupBy("event_date")
        .agg(F.sum("n").alias("n"))
        .filter("n > 0")
        .collect()
    )
    if removed_counts:
        history.rewrite(removed_counts, _build_exclusion_filter(ids))
    return dict(sorted(removed_counts.items()))
