"""Shared helpers for dashboard time series: sample cleaning, evaluation steps and lookback windows.

Dashboards are evaluated at *steps*, every 15 seconds from the Unix epoch. Each step has a five-minute
lookback window that ends at, and includes, the step's timestamp.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lead,
    least,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from millrace.functions.numbers import ceil_div, floor_div, is_finite
from millrace.functions.times import HOUR, MINUTE, SECOND, period_number

STEP = 15 * SECOND
LOOKBACK = 5 * MINUTE
LOOKBACK_STEPS = LOOKBACK // STEP
_SLICE_STEPS = 2 * HOUR // STEP


def label(name: str) -> Column:
    return col("labels")[name]


def finite_samples(samples: DataFrame, *metrics: str) -> DataFrame:
    """Return samples with finite values, optionally restricted to the given metrics."""
    finite = samples.filter(is_finite(col("sample_value")))
    return finite.filter(col("metric").isin(*metrics)) if metrics else finite


def deduplicate_samples(samples: DataFrame, **series: Column) -> DataFrame:
    """Deduplicate samples by series and `sampled_at`, keeping the maximum as `value`."""
    keys = [column.alias(name) for name, column in series.items()]
    return samples.groupBy(*keys, "sampled_at").agg(
        F.max("sample_value").alias("value")
    )


def step_time() -> Column:
    return timestamp_micros(col("step") * STEP).alias("step_at")


def with_time_slices(
    samples: DataFrame, series: Sequence[str]
) -> tuple[DataFrame, WindowSpec]:
    """Partition each series into independent time slices so it can be processed by multiple tasks.

    Adds `slice` and `first_step`, the first step whose lookback includes the sample. Samples in the last five
    minutes of a slice are replicated into the next. Also returns a window partitioned by series and slice.
    """
    first_step = col("first_step")
    slices = sequence(
        floor_div(first_step, _SLICE_STEPS),
        floor_div(first_step + LOOKBACK_STEPS - 1, _SLICE_STEPS),
    )
    with_first_step = samples.withColumn(
        "first_step", ceil_div(unix_micros("sampled_at"), STEP)
    )
    return with_first_step.withColumn("slice", explode(slices)), Window.partitionBy(
        *series, "slice"
    )


def steps_where_latest(window: WindowSpec) -> Column:
    """Return the steps at which a sample is the latest in the lookback, or null if superseded at its first step."""
    first_step = col("first_step")
    last_step = (
        least(
            first_step + LOOKBACK_STEPS,
            lead(first_step).over(window.orderBy("sampled_at")),
        )
        - 1
    )
    return when(first_step <= last_step, sequence(first_step, last_step))


def is_reported_step(all_samples: DataFrame) -> Column:
    """Check that `step` is within its row's slice and no later than the latest sample across all series."""
    max_step = all_samples.select(period_number(F.max("sampled_at"), STEP)).scalar()
    return (floor_div(col("step"), _SLICE_STEPS) == col("slice")) & (
        col("step") <= max_step
    )
