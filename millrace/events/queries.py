"""Event jobs that read from a dataset directory. Jobs that write tables use a scratch warehouse."""

import datetime
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from millrace import tables
from millrace.cdc.decode import CHANGE_LOGS
from millrace.events import codec, contract, delivery, erasure, history, serving
from millrace.functions.times import to_utc_ntz
from millrace.schemas import EVENT_POSITION
from millrace.sources.datasets import read_dataset
from millrace.sources.topics import write_topic_folders
from millrace.storage.dated import DatePartitionedTable
from millrace.storage.scratch import scratch_folder
from millrace.storage.warehouse import Warehouse

_log = logging.getLogger(__name__)


def _build_history_table(spark: SparkSession, data_dir: str) -> DatePartitionedTable:
    table = tables.event_history(Warehouse.scratch(spark))
    history.append_history(read_dataset(spark, data_dir, "event_history"), table)
    return table


def event_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each event topic record into typed fields and flag whether ingestion would accept it."""
    events = codec.decode_events(read_dataset(spark, data_dir, "event_records")).drop(
        "appended_at"
    )
    return serving.with_payload_json(events).withColumn("accepted", codec.is_accepted())


def event_contract_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all event contract violations by record and field."""
    return contract.list_violations(read_dataset(spark, data_dir, "event_records"))


def event_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the history as keyed JSON records and write one folder per topic for republishing."""
    records = codec.encode_events(read_dataset(spark, data_dir, "event_history"))
    return write_topic_folders(records, str(scratch_folder(spark, "topics") / "events"))


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the offset range, gaps and duplicate reads for each topic partition."""
    dataset_names = ["event_records", *(log.records for log in CHANGE_LOGS)]
    records = reduce(
        DataFrame.union, (read_dataset(spark, data_dir, name) for name in dataset_names)
    )
    return delivery.audit_offsets(
        records, [*codec.EVENT_TOPICS, *(log.topic for log in CHANGE_LOGS)]
    )


def event_watermark_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that arrived behind their partition's ten-second watermark."""
    return delivery.find_late_events(
        codec.accepted_events(read_dataset(spark, data_dir, "event_records"), fields=())
    )


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report events delivered more than once and whether their deliveries conflict."""
    return delivery.find_duplicate_deliveries(
        read_dataset(spark, data_dir, "event_history")
    )


def approx_hot_partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that cause partition skew by accounting for at least 1% of a topic's records."""
    return delivery.find_hot_keys(read_dataset(spark, data_dir, "event_records"))


def serving_rebuild_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the serving table from the history and return its rows."""
    table = tables.events_realtime(Warehouse.scratch(spark))
    serving.rebuild_serving(read_dataset(spark, data_dir, "event_history"), table)
    return table.read()


def serving_merge_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new records into a serving table built from the history and report each row's merge action."""
    table = tables.events_realtime(Warehouse.scratch(spark))
    serving.rebuild_serving(read_dataset(spark, data_dir, "event_history"), table)
    merged = serving.merge_events(read_dataset(spark, data_dir, "event_records"), table)
    return merged.select(
        "event_id",
        "merge_action",
        "event_type",
        "producer",
        "occurred_at",
        "ingested_at",
        *EVENT_POSITION
    )


def history_date_range_read(
    spark: SparkSession,
    data_dir: str,
    start_date: datetime.date = datetime.date(2026, 3, 9),
    end_date: datetime.date = datetime.date(2026, 3, 11),
) -> DataFrame:
    """Write the history partitioned by date, then read back a date range."""
    return serving.with_payload_json(
        history.read_date_range(
            _build_history_table(spark, data_dir), start_date, end_date
        )
    )


def history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the history by replaying the topics and report the rows added per date."""
    records = read_dataset(spark, data_dir, "event_records")
    return history.backfill_history(records, _build_history_table(spark, data_dir))


def history_compaction(
    spark: SparkSession, data_dir: str, hours_per_append: int = 3
) -> DataFrame:
    """Write the history in small appends, compact it, and summarize each date partition's contents and files."""
    table = tables.event_history(Warehouse.scratch(spark))
    events = read_dataset(spark, data_dir, "event_history")
    hour = F.hour(to_utc_ntz(col("occurred_at")))
    for start_hour in range(0, 24, hours_per_append):
        history.append_history(
            events.filter(hour.between(start_hour, start_hour + hours_per_append - 1)),
            table,
        )
    history.compact_history(table)
    return history.describe_history(table)


def history_customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the events of customers deleted in the change log and return the remaining history."""
    table = _build_history_table(spark, data_dir)
    deleted_customers = erasure.find_deleted_customers(
        read_dataset(spark, data_dir, "customer_records")
    )
    for date, removed_count in erasure.erase_customers(
        table, deleted_customers
    ).items():
        _log.info("Removed %d rows from %s", removed_count, date)
    return serving.with_payload_json(table.read().drop("load_id"))
