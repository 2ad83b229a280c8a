"""Kafka topic throughput and consumer lag."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode_outer,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from millrace.functions.json import canonical_json
from millrace.functions.times import MINUTE, SECOND, truncate_to_period
from millrace.metrics import series
from millrace.metrics.series import LOOKBACK, LOOKBACK_STEPS, STEP, label

# Offset counters published by the Kafka exporter.
LOG_END_OFFSET_METRIC = "kafka_topic_partition_current_offset"
CONSUMER_OFFSET_METRIC = "kafka_consumergroup_current_offset"


def _extrapolated_rate() -> Column:
    """Compute a counter's per-second rate over one lookback window.

    Samples rarely align with the window boundaries, so the increase is extrapolated to each boundary, or by
    only half the average sample interval if the series appears to start or end inside the window. Backward
    extrapolation stops where the counter would have been zero.
    """
    num_intervals = col("sample_count") - 1
    increase = col("increase")
    first_value = col("first_value")
    span = col("last_at") - col("first_at")
    window_end = col("step") * STEP

    def extrapolate(to_boundary: Column) -> Column:
        # The threshold is 1.1 average sample intervals. Integer arithmetic keeps the comparison exact on ties.
        return when(
            10 * to_boundary * num_intervals >= 11 * span, span / num_intervals / 2
        ).otherwise(to_boundary)

    to_zero = when((increase > 0) & (first_value >= 0), span * first_value / increase)
    to_start = least(extrapolate(col("first_at") - (window_end - LOOKBACK)), to_zero)
    to_end = extrapolate(window_end - col("last_at"))
    return increase * (span + to_start + to_end) / span / (LOOKBACK / SECOND)


def record_rates(samples: DataFrame) -> DataFrame:
    """Compute records per second for each topic and step. A decrease is treated as a counter reset to zero."""
    counters = series.deduplicate_samples(
        series.finite_samples(samples, LOG_END_OFFSET_METRIC),
        series=canonical_json(col("labels")),
        topic=label("topic"),
    )
    sliced, window = series.with_time_slices(counters, ["series"])
    value = col("value")
    previous = F.lag(value).over(window.orderBy("sampled_at"))

    # Emit each sample at its first step, then fill the steps up to the next sample with null-sample
    # rows so the range window produces a result at every step.
    is_sample = zeroifnull("copy") == 0
    gap_filled = (
        sliced.withColumns(
            {
                "growth": when(value >= previous, value - previous)
                .when(value < previous, value)
                .otherwise(0),
                "steps": series.steps_where_latest(window),
            }
        )
        .select("*", posexplode_outer("steps").alias("copy", "step"))
        .select(
            "series",
            "topic",
            "slice",
            col("step").isNotNull().alias("reports"),
            coalesce("step", "first_step").alias("step"),
            when(
                is_sample,
                struct(unix_micros("sampled_at").alias("at"), "value", "growth"),
            ).alias("sample"),
        )
    )
    lookback = window.orderBy("step").rangeBetween(1 - LOOKBACK_STEPS, 0)
    first_sample = F.min("sample").over(lookback)
    lookback_aggs = {
        "sample_count": count("sample").over(lookback),
        "first_at": first_sample["at"],
        "first_value": first_sample["value"],
        "last_at": F.max("sample.at").over(lookback),
        "increase": F.sum("sample.growth").over(lookback) - first_sample["growth"],
    }
    return (
        gap_filled.withColumns(lookback_aggs)
        .filter(
            col("reports")
            & (col("sample_count") > 1)
            & series.is_reported_step(samples)
        )
        .groupBy("topic", series.step_time())
        .agg(
            F.sum(_extrapolated_rate()).alias("records_per_second"),
            count("*").alias("series_count"),
        )
    )


def consumer_lag(samples: DataFrame) -> DataFrame:
    """Compute lag per consumer group, topic and minute, over partitions where both offsets were sampled."""
    join_keys = {
        "topic": label("topic"),
        "partition": label("partition"),
        "minute_at": truncate_to_period(col("sampled_at"), MINUTE),
    }

    def get_latest_offsets(
        metric: str, output_col: str, *extra_keys: Column
    ) -> DataFrame:
        return (
            series.finite_samples(samples, metric)
            .groupBy(
                *(column.alias(key) for key, column in join_keys.items()), *extra_keys
            )
            .agg(
                F.max(struct("sampled_at", "sample_value"))["sample_value"].alias(
                    output_col
                )
            )
            .dropna()
        )

    lag = greatest(col("written") - col("read"), lit(0.0))
    return (
        get_latest_offsets(
            CONSUMER_OFFSET_METRIC,
            "read",
            label("consumergroup").alias("consumer_group"),
        )
        .join(get_latest_offsets(LOG_END_OFFSET_METRIC, "written"), list(join_keys))
        .groupBy("consumer_group", "topic", "minute_at")
        .agg(
            F.sum(lag).alias("total_lag"),
            F.max(lag).alias("max_lag"),
            count("*").alias("partition_count"),
        )
    )
