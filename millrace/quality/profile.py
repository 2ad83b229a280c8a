"""Profile historical events to find when and how the data changed."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    posexplode_outer,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)

from millrace.events.contract import PRODUCERS
from millrace.functions.numbers import ceil_div
from millrace.functions.times import HOUR, MINUTE, millis_between, period_number
from millrace.operators.keyed import lookup_join
from millrace.quality import checks
from millrace.quality.scan import MAX_EVENT_AGE
from millrace.storage.scratch import checkpoint

SCAN_MINUTE = 7


def quality_by_date(history: DataFrame) -> DataFrame:
    """Run the event quality checks for each date in the history."""
    defect_checks = {
        "duplicate_event_ids": checks.duplicate_count("event_id"),
        "missing_ingested_at": checks.missing_count("ingested_at"),
        "invalid_producers": checks.invalid_count("producer", PRODUCERS),
    }
    all_checks = {"row_count": checks.row_count(), **defect_checks}
    return (
        history.groupBy("event_date", "event_id")
        .agg(*(check.part.alias(name) for name, check in all_checks.items()))
        .groupBy("event_date")
        .agg(
            *(
                check.combine(col(name)).alias(name)
                for name, check in all_checks.items()
            )
        )
        .withColumn("passed", greatest(*defect_checks) == 0)
    )


def replay_freshness(
    events: DataFrame, max_age: timedelta = MAX_EVENT_AGE, minute: int = SCAN_MINUTE
) -> DataFrame:
    """Reconstruct the hourly freshness check results for each topic from event arrival times."""
    # Scans are numbered by hour. A single pass aggregates the events to one row per topic and scan.
    first_visible_scan = ceil_div(unix_micros("appended_at") - minute * MINUTE, HOUR)
    arrival_hour = period_number(col("appended_at"), HOUR)
    arrivals = checkpoint(
        events.groupBy("source_topic", first_visible_scan.alias("scan")).agg(
            F.max("occurred_at").alias("newest"),
            F.min(arrival_hour).alias("low"),
            F.max(arrival_hour).alias("high"),
        )
    )
    all_scans = arrivals.select(sequence(F.min("low"), F.max("high") + 1)).scalar()
    topic_scans = (
        arrivals.select("source_topic").distinct().withColumn("scans", all_scans)
    )
    cumulative_window = Window.partitionBy("source_topic").orderBy("scan")
    return (
        topic_scans.select("source_topic", explode("scans").alias("scan"))
        .join(arrivals, ["source_topic", "scan"], "left")
        .select(
            "source_topic",
            timestamp_micros(col("scan") * HOUR + minute * MINUTE).alias("scanned_at"),
            F.max("newest").over(cumulative_window).alias("newest_occurred_at"),
        )
        .withColumn(
            "age_ms", millis_between(col("newest_occurred_at"), col("scanned_at"))
        )
        .withColumn(
            "fresh",
            (col("age_ms") < max_age // timedelta(milliseconds=1)).eqNullSafe(True),
        )
    )


def profile_payload_keys(events: DataFrame) -> DataFrame:
    """Return the frequency, null count, cardinality and first/last seen times per event type and payload key."""
    entries = events.select(
        "*", posexplode_outer("payload").alias("n", "payload_key", "value")
    )
    key_stats = checkpoint(
        entries.groupBy("event_type", "payload_key")
        .agg(
            count("*").alias("event_count"),
            count_if(col("value").isNull()).alias("null_count"),
            count_distinct("value").alias("distinct_values"),
            F.min("occurred_at").alias("first_seen_at"),
            F.max("occurred_at").alias("last_seen_at"),
            # Each event has exactly one row at position 0 (null for an empty payload), so these sum to the event count.
            count_if(zeroifnull("n") == 0).alias("first_entries"),
        )
        .withColumn("type", struct("event_type"))
    )
    type_totals = key_stats.groupBy("type").agg(
        F.sum("first_entries").alias("events_of_type")
    )
    return lookup_join(
        key_stats.dropna(subset="payload_key"), type_totals, "type"
    ).select(
        "event_type",
        "payload_key",
        "event_count",
        "null_count",
        "distinct_values",
        (col("event_count") / col("events_of_type")).alias("key_share"),
        "first_seen_at",
        "last_seen_at",
    )
