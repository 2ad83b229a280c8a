"""Delivery audits: offset gaps, duplicates, late events and hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    inline,
    length,
    lit,
    regexp_extract_all,
    shiftright,
    size,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)

from millrace.functions.json import canonical_json
from millrace.functions.times import SECOND, millis_between
from millrace.operators.keyed import lookup_join
from millrace.operators.running import (
    OFFSET_BLOCK_BITS,
    Ordering,
    before,
    with_running_aggregates,
)
from millrace.schemas import EVENT_POSITION
from millrace.storage.scratch import stage

WATERMARK_DELAY = 10 * SECOND


def audit_offsets(records: DataFrame, subscribed_topics: Sequence[str]) -> DataFrame:
    """Report the offset range, gaps, and row and distinct offset counts for each topic partition.

    Offsets are first packed into 64-bit bitmaps, which shrinks the shuffle by that factor and reduces
    the distinct offset count to a bit count.
    """
    partition_keys = ["topic", "kafka_partition"]
    bitmaps = records.groupBy(
        *partition_keys, shiftright("kafka_offset", 6).alias("word")
    ).agg(
        count("*").alias("rows"),
        expr("bit_or(shiftleft(1L, int(kafka_offset & 63)))").alias("bits"),
        F.min("kafka_offset").alias("low"),
        F.max("kafka_offset").alias("high"),
    )
    ordering = Ordering(partition_keys, ["word"], shiftright("word", OFFSET_BLOCK_BITS))
    with_previous_high = with_running_aggregates(
        bitmaps, ordering, previous_high=before(F.max, col("high"))
    )
    preceding_gap = zeroifnull(col("low") - col("previous_high") - 1)
    internal_gaps = regexp_extract_all(F.bin("bits"), lit("0+(?=1)"), 0)
    offset_count = F.sum(bit_count("bits"))
    return with_previous_high.groupBy(*partition_keys).agg(
        col("topic").isin(*subscribed_topics).alias("subscribed"),
        F.sum("rows").alias("row_count"),
        offset_count.alias("offset_count"),
        F.min("low").alias("first_offset"),
        F.max("high").alias("last_offset"),
        (F.max("high") - F.min("low") - (offset_count - 1)).alias("missing_offsets"),
        (count_if(preceding_gap > 0) + F.sum(size(internal_gaps))).alias("hole_count"),
        F.max(greatest(preceding_gap, length(array_max(internal_gaps)))).alias(
            "longest_hole"
        ),
    )


def find_late_events(events: DataFrame, delay: int = WATERMARK_DELAY) -> DataFrame:
    """Return records at or behind their partition's watermark (the maximum event time so far, minus `delay`).

    These are the rows that a job with that watermark would treat as late.
    """
    records = events.select(*EVENT_POSITION, "event_id", "occurred_at").distinct()
    ordering = Ordering(
        ["source_topic", "kafka_partition"],
        ["kafka_offset"],
        shiftright("kafka_offset", OFFSET_BLOCK_BITS),
    )
    return (
        with_running_aggregates(
            records, ordering, newest=before(F.max, unix_micros("occurred_at"))
        )
        .withColumn("watermark_at", timestamp_micros(col("newest") - delay))
        .filter(col("occurred_at") <= col("watermark_at"))
        .withColumn(
            "late_by_ms", millis_between(col("occurred_at"), col("watermark_at"))
        )
        .drop("newest")
    )


def find_duplicate_deliveries(history: DataFrame) -> DataFrame:
    """Find events that are duplicated in the history, and summarise how their deliveries differ."""
    duplicate_ids, _ = stage(
        history.groupBy("event_id").count().filter(col("count") > 1).select("event_id")
    )
    # Duplicates are rare, so filter to them before computing the expensive distinct counts.
    deliveries = lookup_join(history, duplicate_ids, "event_id", "left_semi")
    return deliveries.groupBy("event_id").agg(
        count("*").alias("row_count"),
        count_distinct(*EVENT_POSITION).alias("delivery_count"),
        count_distinct("source_topic").alias("topic_count"),
        count_distinct("occurred_at").alias("occurred_at_count"),
        count_distinct(coalesce(canonical_json(col("payload")), lit("null"))).alias(
            "payload_count"
        ),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def find_hot_keys(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the keys that account for roughly `min_share` or more of their topic's keyed records.

    A frequent-items sketch per topic avoids shuffling every distinct key. Its error is far below a quarter
    of `min_share`, so no key at the threshold is missed and no key below half of it is reported.
    """
    top_k = round(2 / min_share)
    max_items_tracked = round(100 / min_share)
    top_keys_by_topic = (
        records.filter(col("record_key").isNotNull())
        .groupBy("topic")
        .agg(
            expr(f"approx_top_k(record_key, {top_k}, {max_items_tracked})").alias(
                "top"
            ),
            count("*").alias("topic_rows"),
        )
    )
    candidates = top_keys_by_topic.select(
        "topic", inline("top").alias("record_key", "estimated_rows"), "topic_rows"
    )
    return candidates.filter(
        col("estimated_rows") >= col("topic_rows") * min_share * 0.75
    )
