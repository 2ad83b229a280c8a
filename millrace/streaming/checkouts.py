"""Streaming jobs that enrich checkouts with customer data and match them to the resulting orders."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from millrace.cdc.decode import ORDERS, decode_valid_changes
from millrace.events import payload
from millrace.events.codec import accepted_events_of_type
from millrace.functions.times import MINUTE, millis_between, period_number, utc_date
from millrace.operators.keyed import lookup_join
from millrace.operators.pruning import build_date_predicate
from millrace.schemas import EVENT_POSITION
from millrace.storage.dated import DatePartitionedTable
from millrace.storage.keyed import KeyedTable
from millrace.storage.scratch import kept
from millrace.storage.warehouse import Table, Warehouse, internal_name
from millrace.streaming.runner import MicroBatch, append_idempotently, start_job

MAX_MATCH_DELAY = 10 * MINUTE

_CHECKOUT_COLUMNS = ("event_id", "customer_id", "amount", "occurred_at")
_JOIN_KEYS = ["customer_id", "amount", "slot"]


def checkouts(event_records: DataFrame) -> DataFrame:
    """Extract checkout events with their customer ID and amount, which are null if they cannot be parsed."""
    return accepted_events_of_type(
        event_records, [payload.CHECKOUT], ["payload"]
    ).select(
        "event_id",
        "occurred_at",
        payload.checkout_customer_id().alias("customer_id"),
        payload.checkout_amount().alias("amount"),
        *EVENT_POSITION,
    )


def enriched_checkouts(warehouse: Warehouse) -> Table:
    ddl = (
        "event_id string, occurred_at timestamp, customer_id bigint, amount decimal(12,2), "
        "known_customer boolean, email string, customer_status string, "
        "source_topic string, kafka_partition int, kafka_offset bigint, load_id string"
    )
    return Table(warehouse, "analytics.enriched_checkouts", ddl)


def start_checkout_enrichment(
    records: DataFrame,
    read_customers: Callable[[], DataFrame],
    output: Table,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append checkouts enriched with customer email and status. Customers are reloaded for each micro-batch."""

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        customers = read_customers().selectExpr(
            "id AS customer_id",
            "true AS known_customer",
            "email",
            "status AS customer_status",
        )
        enriched = lookup_join(checkouts(batch_df), customers, "customer_id").fillna(
            False, "known_customer"
        )
        append_idempotently(output, enriched, batch, EVENT_POSITION)

    return start_job(records, write_batch, [output], checkpoint_dir, interval)


def _explode_time_slots(*offsets: int) -> Column:
    """Explode each row into one row per offset, relative to its own time slot."""
    return explode(array(*(col("slot") + offset for offset in offsets)))


def match_checkouts(candidates: DataFrame) -> DataFrame:
    """Left join checkouts to orders with the same customer and amount placed up to `MAX_MATCH_DELAY` later.

    Binning time into slots of that length turns the range join into an equi-join and spreads a hot
    customer across many join keys. An unmatched checkout produces one row with a null `order_id`.
    """
    is_order = col("order_id").isNotNull()
    left = candidates.filter(~is_order).select(
        "event_id", *_JOIN_KEYS, col("at").alias("occurred_at")
    )
    right = candidates.filter(is_order).withColumn("slot", _explode_time_slots(-1, 0))
    right = right.select(*_JOIN_KEYS, "order_id", col("at").alias("ordered_at"))
    delay = unix_micros("ordered_at") - unix_micros("occurred_at")
    key_conditions = [col(f"c.{name}") == col(f"o.{name}") for name in _JOIN_KEYS]
    joined = left.alias("c").join(
        right.alias("o"), [*key_conditions, delay.between(0, MAX_MATCH_DELAY)], "left"
    )
    return joined.select(
        *(f"c.{name}" for name in _CHECKOUT_COLUMNS), "order_id", "ordered_at"
    )


@dataclass(frozen=True)
class CheckoutMatches:
    """Join results (`matches`) and the date-partitioned checkouts and orders received so far (`sightings`).

    Spark's stream-stream outer join has to drop late rows in order to emit a checkout as unmatched.
    Here an unmatched checkout is emitted immediately and retracted whenever its order arrives.
    """

    matches: KeyedTable
    sightings: DatePartitionedTable

    @classmethod
    def of(
        cls, warehouse: Warehouse, name: str = "analytics.checkout_orders"
    ) -> "CheckoutMatches":
        common_ddl = "event_id string, customer_id bigint, amount decimal(12,2)"
        matches_ddl = f"{common_ddl}, occurred_at timestamp, order_id bigint, ordered_at timestamp, delay_ms bigint"
        state_ddl = (
            f"{common_ddl}, order_id bigint, at timestamp, slot bigint, day date"
        )
        keys = [*_CHECKOUT_COLUMNS, "order_id", "ordered_at"]
        return cls(
            KeyedTable(
                warehouse, name, matches_ddl, keys, order=["deleted"], bucketed=False
            ),
            DatePartitionedTable(
                warehouse, internal_name(name, "sightings"), state_ddl, "day"
            ),
        )

    def add(self, batch_df: DataFrame) -> None:
        """Store new checkouts and orders, then upsert their matches within the same and adjacent time slots."""
        day = utc_date(timestamp_micros(col("slot") * MAX_MATCH_DELAY))
        with kept(
            batch_df.distinct().withColumn(
                "slot", period_number(col("at"), MAX_MATCH_DELAY)
            )
        ) as new_rows:
            self.sightings.append(new_rows.withColumn("day", day))
            lookup_keys = new_rows.withColumn(
                "slot", _explode_time_slots(-1, 0, 1)
            ).select(*_JOIN_KEYS)
            candidates = self.sightings.read(
                build_date_predicate(lookup_keys.withColumn("day", day), "day")
            )
            matches = match_checkouts(
                candidates.join(
                    lookup_keys.distinct(), _JOIN_KEYS, "left_semi"
                ).distinct()
            )
            self.matches.upsert(_with_retractions(matches))


def _with_retractions(matches: DataFrame) -> DataFrame:
    """Add a tombstone for each match to retract the checkout's earlier unmatched row."""
    deleted_flags = when(col("order_id").isNull(), lit([False])).otherwise(
        lit([False, True])
    )
    order_columns = {
        name: when(~col("deleted"), col(name)) for name in ("order_id", "ordered_at")
    }
    changes = matches.withColumn("deleted", explode(deleted_flags)).withColumns(
        order_columns
    )
    return changes.withColumn(
        "delay_ms", millis_between(col("occurred_at"), col("ordered_at"))
    )


def start_checkout_matching(
    event_records: DataFrame,
    order_records: DataFrame,
    target: CheckoutMatches,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Match checkouts to orders inserted up to ten minutes later, regardless of arrival order."""
    checkout_events = checkouts(event_records).selectExpr(
        "event_id", "customer_id", "amount", "occurred_at AS at"
    )
    orders = (
        decode_valid_changes(order_records, ORDERS)
        .filter(col("op") == "c")
        .selectExpr(
            "after.customer_id",
            "after.amount",
            "after.id AS order_id",
            "changed_at AS at",
        )
    )
    stream = checkout_events.unionByName(orders, allowMissingColumns=True).dropna(
        subset=["customer_id", "amount"]
    )
    return start_job(
        stream,
        lambda df, _: target.add(df),
        [target.matches, target.sightings],
        checkpoint_dir,
        interval,
    )
