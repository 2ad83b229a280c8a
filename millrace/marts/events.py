"""Hourly event mart, with full-refresh and incremental builds."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, zeroifnull

from millrace import tables
from millrace.functions.times import to_utc_ntz, truncate_ntz_to_hour
from millrace.marts.totals import IncrementalTotals
from millrace.operators.keyed import compare_rows
from millrace.schemas import EVENT_POSITION
from millrace.storage.keyed import KeyedTable
from millrace.storage.warehouse import Warehouse, internal_name

# Event fields required by the mart, in addition to the event ID and event time.
MART_FIELDS = ("producer", "event_type", "ingested_at")
_GROUP_KEYS = ("event_hour", "producer", "event_type")


def _with_hour(staged_events: DataFrame) -> DataFrame:
    return staged_events.withColumn(
        "event_hour", truncate_ntz_to_hour(col("occurred_at"))
    )


def event_hourly(staged_events: DataFrame) -> DataFrame:
    """Aggregate event volume and latency by hour, producer and event type."""
    return (
        _with_hour(staged_events)
        .groupBy(*_GROUP_KEYS)
        .agg(
            count("*").alias("event_count"),
            avg("producer_latency_ms").alias("avg_producer_latency_ms"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )


def with_previous_counts(mart: DataFrame, previous_mart: DataFrame) -> DataFrame:
    """Add each group's `previous_event_count` from an earlier snapshot of the mart."""
    diff = compare_rows(
        previous_mart, mart, _GROUP_KEYS, ["event_count"], nullable_key=True
    )
    previous_count = zeroifnull("old.event_count").alias("previous_event_count")
    return diff.filter(col("new").isNotNull()).select(
        *_GROUP_KEYS, "new.*", previous_count
    )


def count_by_producer(served_events: DataFrame, as_of: datetime) -> DataFrame:
    """Count each producer's total events and those ingested in the hour ending at `as_of`."""
    start, end = (to_utc_ntz(lit(ts)) for ts in (as_of - timedelta(hours=1), as_of))
    in_last_hour = (col("ingested_at") > start) & (col("ingested_at") <= end)
    return served_events.groupBy("producer").agg(
        count("*").alias("event_count"), count_if(in_last_hour).alias("last_hour_count")
    )


def _to_member_rows(staged_events: DataFrame) -> DataFrame:
    # Spark pushes string filters down to Parquet for page skipping, but not timestamp_ntz filters.
    return _with_hour(staged_events).withColumn(
        "hour_text", col("event_hour").cast("string")
    )


@dataclass(frozen=True)
class LiveEventHourly:
    """Incrementally maintained hourly mart that aggregates the latest delivery of each event."""

    hours: IncrementalTotals

    @classmethod
    def of(
        cls, warehouse: Warehouse, name: str = "marts.fct_event_hourly_live"
    ) -> "LiveEventHourly":
        delivery_schema = (
            "event_id string, hour_text string, event_hour timestamp_ntz, producer string, event_type string, "
            "ingested_at timestamp_ntz, producer_latency_ms bigint, "
            "source_topic string, kafka_partition int, kafka_offset bigint"
        )
        members = KeyedTable(
            warehouse,
            internal_name(name, "members"),
            delivery_schema,
            ["event_id"],
            EVENT_POSITION,
            sorted_by=["hour_text"],
        )
        mart = KeyedTable(
            warehouse,
            name,
            f"{tables.EVENT_HOURLY_SCHEMA}, hour_text string, latency_count bigint, latency_sum decimal(38,0)",
            ["hour_text", *_GROUP_KEYS],
            hidden=["hour_text", "latency_count", "latency_sum"],
            bucketed=False,
            sorted_by=["hour_text"],
        )
        sum_exprs = {
            "event_count": "1",
            "latency_count": "int(producer_latency_ms IS NOT NULL)",
            "latency_sum": "CAST(producer_latency_ms AS decimal(20,0))",
        }
        derived_exprs = {
            "avg_producer_latency_ms": "try_divide(double(latency_sum), latency_count)"
        }
        return cls(
            IncrementalTotals(
                members,
                mart,
                sum_exprs,
                "last_ingested_at",
                "ingested_at",
                derived_exprs,
            )
        )

    @property
    def mart(self) -> KeyedTable:
        return self.hours.totals

    def rebuild(self, staged_events: DataFrame) -> None:
        """Fully refresh the mart. Event IDs must be unique."""
        self.hours.rebuild(_to_member_rows(staged_events))

    def add(self, staged_deliveries: DataFrame) -> None:
        """Upsert a batch of new, late and redelivered events, writing only the affected groups."""
        self.hours.apply(_to_member_rows(staged_deliveries))
