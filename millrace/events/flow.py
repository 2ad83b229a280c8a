"""Reconcile topic records against the history and serving tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when, zeroifnull

from millrace.events.codec import EVENT_FIELDS, EVENT_TOPICS, is_accepted
from millrace.functions.times import HOUR, truncate_to_period
from millrace.operators.keyed import lookup_join
from millrace.operators.parse import with_json_fields
from millrace.quality.scan import Verdict
from millrace.schemas import EVENT_POSITION, RECORD_POSITION
from millrace.storage.dated import DatePartitionedTable
from millrace.storage.keyed import KeyedTable
from millrace.storage.scratch import stage

RECORD_OUTCOMES = ("unsubscribed", "malformed", "incomplete", "superseded", "served")


def reconcile_records(
    records: DataFrame, serving: KeyedTable, history: DatePartitionedTable
) -> Verdict:
    """Count input rows, duplicate reads, each of the `RECORD_OUTCOMES` and history rows per topic and arrival hour.

    `lost_count` counts accepted records that are missing from the history, or whose event is missing from the
    serving table. Validation fails if any record is lost. Neither table is modified.
    """
    outcome = (
        when(~col("topic").isin(*EVENT_TOPICS), "unsubscribed")
        .when(~col("well_formed"), "malformed")
        .when(~col("accepted"), "incomplete")
        .when(col("served_from") == struct(*RECORD_POSITION), "served")
        .when(col("served_from").isNotNull(), "superseded")
    )
    is_expected = col("topic").isin(*EVENT_TOPICS) & col("accepted")
    is_lost = is_expected & (col("served_from").isNull() | col("stored").isNull())
    read_counts = (
        with_json_fields(
            records,
            "record_value",
            {name: EVENT_FIELDS[name] for name in ("event_id", "occurred_at")},
        )
        .withColumns(
            {
                "arrival_hour": truncate_to_period(col("appended_at"), HOUR),
                "accepted": is_accepted(),
            }
        )
        .groupBy(
            *RECORD_POSITION, "arrival_hour", "well_formed", "accepted", "event_id"
        )
        .agg(count("*").alias("reads"))
    )
    history_counts = (
        history.read().groupBy(*EVENT_POSITION).count().toDF(*RECORD_POSITION, "stored")
    )
    serving_positions = serving.read().select(
        "event_id", struct(*EVENT_POSITION).alias("served_from")
    )
    report, metrics = stage(
        lookup_join(read_counts, serving_positions, "event_id")
        .join(history_counts, list(RECORD_POSITION), "left")
        .groupBy("topic", "arrival_hour")
        .agg(
            F.sum("reads").alias("row_count"),
            F.sum(col("reads") - 1).alias("reread_count"),
            *(
                count_if(outcome == name).alias(f"{name}_count")
                for name in RECORD_OUTCOMES
            ),
            zeroifnull(F.sum("stored")).alias("history_count"),
            count_if(is_lost).alias("lost_count"),
        ),
        lost=F.sum("lost_count"),
    )
    return Verdict(report, not metrics["lost"])
