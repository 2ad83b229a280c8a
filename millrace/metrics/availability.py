"""Availability and outage detection for scrape targets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, unix_micros, when

from millrace.functions.times import HOUR, SECOND, period_number
from millrace.metrics import series
from millrace.operators.running import Ordering, before, with_running_aggregates
from millrace.storage.scratch import checkpoint

TARGET_LABELS = ("job", "instance")


def _up_samples(samples: DataFrame) -> DataFrame:
    return series.deduplicate_samples(
        series.finite_samples(samples, "up"),
        **{n: series.label(n) for n in TARGET_LABELS}
    )


def availability(samples: DataFrame) -> DataFrame:
    """Return each target's latest `up` value at every step. Stale targets are omitted rather than reported as 0."""
    sliced, window = series.with_time_slices(_up_samples(samples), TARGET_LABELS)
    return (
        sliced.withColumn("steps", series.steps_where_latest(window))
        .withColumn("step", explode("steps"))
        .filter(series.is_reported_step(samples))
        .select(*TARGET_LABELS, series.step_time(), col("value").alias("up_value"))
    )


def healthy_counts(samples: DataFrame) -> DataFrame:
    """Count healthy and reporting targets per step. `is_latest` flags the latest step, shown on dashboard panels."""
    counts = checkpoint(
        availability(samples)
        .groupBy("step_at")
        .agg(F.sum("up_value").alias("healthy_count"), count("*").alias("target_count"))
    )
    return counts.withColumn(
        "is_latest", col("step_at") == counts.select(F.max("step_at")).scalar()
    )


def outages(samples: DataFrame) -> DataFrame:
    """Return one row per run of consecutive `up` = 0 samples for a target, with its recovery time.

    An outage's down samples and its recovery sample share the same preceding healthy sample, so that
    sample's timestamp serves as the grouping key.
    """
    sampled_at = col("sampled_at")
    is_down = col("value") == 0
    with_previous = with_running_aggregates(
        _up_samples(samples),
        Ordering(TARGET_LABELS, ["sampled_at"], period_number(sampled_at, HOUR)),
        last_healthy_at=before(F.max, when(~is_down, sampled_at)),
        previous_at=before(F.max, sampled_at),
    )
    follows_down_sample = ~col("previous_at").eqNullSafe(col("last_healthy_at"))
    return (
        with_previous.filter(is_down | follows_down_sample)
        .groupBy(*TARGET_LABELS, "last_healthy_at")
        .agg(
            F.min(sampled_at).alias("started_at"),
            F.max(when(is_down, sampled_at)).alias("last_down_at"),
            F.max(when(~is_down, sampled_at)).alias("recovered_at"),
            count_if(is_down).alias("down_samples"),
        )
        .withColumn(
            "duration_seconds",
            (unix_micros("recovered_at") - unix_micros("started_at")) / SECOND,
        )
        .drop("last_healthy_at")
    )
