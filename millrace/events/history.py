"""The append-only event history, partitioned by UTC event date."""

import datetime
import itertools
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    map_from_arrays,
    pmod,
)

from millrace.events.codec import accepted_events, subscribed
from millrace.functions.times import utc_date
from millrace.operators.positions import filter_new_offsets
from millrace.storage.dated import DatePartitionedTable
from millrace.storage.lease import sole_writer

TARGET_FILE_BYTES = 128 * 2**20


def history_rows(events: DataFrame) -> DataFrame:
    """Convert decoded events to the history schema. Late events are partitioned by event date, not arrival date."""
    return events.drop("appended_at").withColumn(
        "event_date", utc_date(col("occurred_at"))
    )


def append_history(
    events: DataFrame, history: DatePartitionedTable, load_id: str = "import"
) -> None:
    """Append rows that already match the history schema, tagging them with `load_id`."""
    history.append(events.withColumn("load_id", lit(load_id)))


def read_date_range(
    history: DatePartitionedTable, start_date: datetime.date, end_date: datetime.date
) -> DataFrame:
    """Read events in an inclusive date range. Other partitions are pruned without listing or opening their files."""
    return history.read(lambda date: start_date <= date <= end_date).drop("load_id")


def backfill_history(records: DataFrame, history: DatePartitionedTable) -> DataFrame:
    """Append replayed records whose Kafka position is missing from the history. Return row counts per date.

    Positions are compared on the raw records, so only the missing ones are parsed.
    """
    load_id = f"backfill-{uuid.uuid4().hex}"
    with sole_writer(history.folder):
        existing = history.read().withColumnRenamed("source_topic", "topic")
        missing = filter_new_offsets(
            subscribed(records), existing, ["topic", "kafka_partition"]
        )
        append_history(history_rows(accepted_events(missing)), history, load_id)

    rows_added = count_if(col("load_id") == load_id)
    return (
        history.read()
        .groupBy("event_date")
        .agg(
            (count("*") - rows_added).alias("rows_before"),
            rows_added.alias("rows_added"),
            count("*").alias("rows_after"),
        )
    )


def get_partition_file_stats(history: DatePartitionedTable) -> DataFrame:
    """Return `file_count` and `total_bytes` per date partition, using only the file listing."""
    files_by_date = history.files().groupBy("event_date")
    return files_by_date.agg(
        count("*").alias("file_count"), F.sum("length").alias("total_bytes")
    )


def compact_history(
    history: DatePartitionedTable,
    end_date: datetime.date | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> list[datetime.date]:
    """Compact small files into files near the target size. Return the dates that were compacted.

    Each output file is written by its own task, so a large partition is rewritten in parallel. A stream may
    append concurrently; set `end_date` (inclusive) to skip later partitions that it would soon fragment again.
    """
    file_stats = get_partition_file_stats(history)
    if end_date:
        file_stats = file_stats.filter(col("event_date") <= end_date)
    target_count = greatest(F.round(col("total_bytes") / target_bytes), lit(1)).cast(
        "int"
    )
    file_counts = dict(
        file_stats.filter(col("file_count") > target_count)
        .select("event_date", target_count)
        .collect()
    )
    if not file_counts:
        return []
    partitions = [date.isoformat() for date in file_counts]

    def lookup_by_date(values: list[int]) -> Column:
        return map_from_arrays(lit(partitions), lit(values))[
            col("event_date").cast("string")
        ]

    *first_file_ids, total_files = itertools.accumulate(file_counts.values(), initial=0)
    # Hashing the source file and row index distributes even identical rows, and is deterministic across task retries.
    row_hash = F.hash("_metadata.file_name", "_metadata.row_index")
    file_id = lookup_by_date(first_file_ids) + pmod(
        row_hash, lookup_by_date(list(file_counts.values()))
    )
    history.rewrite(
        file_counts,
        lambda df: df.withColumn("file", file_id).repartitionById(total_files, "file"),
    )
    return sorted(file_counts)


def describe_history(history: DatePartitionedTable) -> DataFrame:
    """Return row and event counts, the event time range and file statistics for each date partition."""
    event_stats = (
        history.read()
        .groupBy("event_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("event_id").alias("event_count"),
            F.min("occurred_at").alias("first_occurred_at"),
            F.max("occurred_at").alias("last_occurred_at"),
        )
    )
    return event_stats.join(get_partition_file_stats(history), "event_date")
