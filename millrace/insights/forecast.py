"""A seasonal forecast of event volume, as a baseline for capacity planning and volume checks."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    median,
    sequence,
    timestamp_micros,
    try_divide,
    unix_micros,
    unix_seconds,
    weekday,
    when,
    zeroifnull,
)

from millrace.events.payload import EVENT_TYPES
from millrace.functions.times import DAY, HOUR, truncate_to_period, to_utc_ntz
from millrace.storage.scratch import checkpoint

# During training, hourly counts are capped at this multiple of the typical volume for that time of day.
_BURST_FACTOR = 3
# Days below this fraction of the mean daily volume are treated as incomplete and down-weighted proportionally.
_SPARSE_DAY_SHARE = 0.25


def _counted(events: DataFrame) -> DataFrame:
    known_events = events.filter(col("event_type").isin(*EVENT_TYPES))
    return known_events.groupBy(
        "event_type", truncate_to_period(col("occurred_at"), HOUR).alias("event_hour")
    ).count()


def _build_zero_counts(df: DataFrame, start: Column, duration: timedelta) -> DataFrame:
    """Generate a zero count for every known event type and hour, covering `duration` from each row's `start`."""
    return (
        df.withColumn("event_type", explode(lit(list(EVENT_TYPES))))
        .withColumn(
            "hours", explode(sequence(lit(0), lit(duration // timedelta(hours=1) - 1)))
        )
        .select(
            "event_type",
            timestamp_micros(unix_micros(start) + col("hours") * HOUR),
            lit(0),
        )
    )


def _sum_hourly_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("event_type", "event_hour").agg(
        F.sum("count").alias("event_count")
    )


def count_hourly_events(events: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return the zero-filled `event_count` for each known event type and hour in [`start`, `end`)."""
    occurred_at = col("occurred_at")
    single_row = events.sparkSession.range(0, 1, numPartitions=1)
    return _sum_hourly_counts(
        _counted(events.filter((occurred_at >= start) & (occurred_at < end))).union(
            _build_zero_counts(single_row, lit(start), end - start)
        )
    )


def forecast_volume(
    events: DataFrame,
    start: datetime,
    horizon: timedelta,
    half_life: timedelta = timedelta(weeks=4),
) -> DataFrame:
    """Forecast `predicted_count` per event type and hour from `start`, training on all earlier days with events.

    The forecast is a type's mean volume multiplied by hour-of-day and weekday/weekend seasonal factors.
    Means are exponentially weighted by age using `half_life`. Factors are shared across types to keep them
    stable on sparse data. All window functions run on the aggregated type-by-hour grid, not on raw events.
    """
    past_counts = checkpoint(_counted(events.filter(col("occurred_at") < start)))
    single_row = events.sparkSession.range(1)
    hour = col("event_hour")
    days = past_counts.select(truncate_to_period(hour, DAY).alias("day")).distinct()
    zero_counts = _build_zero_counts(days, col("day"), timedelta(days=1)).union(
        _build_zero_counts(single_row, lit(start), horizon)
    )
    grid = _sum_hourly_counts(past_counts.union(zero_counts)).select(
        "event_type",
        "event_hour",
        F.hour(to_utc_ntz(hour)).alias("time_of_day"),
        (weekday(to_utc_ntz(hour)) >= 5).alias("is_weekend"),
        when(hour < start, col("event_count")).alias("volume"),
        F.pow(
            0.5, (start.timestamp() - unix_seconds(hour)) / half_life.total_seconds()
        ).alias("weight"),
    )
    volume_on_full_days = when(col("fullness") == 1, col("volume"))
    median_volume = median(volume_on_full_days).over(
        Window.partitionBy("event_type", "time_of_day")
    )

    def weighted_mean(column: str, *partition_cols: str) -> Column:
        weight = when(col(column).isNotNull(), col("weight"))
        window = Window.partitionBy(*partition_cols)
        return try_divide(
            F.sum(weight * col(column)).over(window), F.sum(weight).over(window)
        )

    def seasonal_factor(season_col: str) -> Column:
        return coalesce(
            try_divide(
                weighted_mean("volume", season_col),
                weighted_mean("level", "event_hour"),
            ),
            lit(1.0),
        )

    day_completeness = try_divide(
        "day_volume", _SPARSE_DAY_SHARE * weighted_mean("day_volume", "event_type")
    )
    return (
        grid.coalesce(1)
        .withColumn(
            "day_volume",
            F.sum("volume").over(Window.partitionBy(truncate_to_period(hour, DAY))),
        )
        .withColumn("fullness", least(day_completeness, lit(1)))
        .withColumn("weight", col("weight") * col("fullness"))
        .withColumn(
            "volume",
            when(hour < start, least("volume", _BURST_FACTOR * (median_volume + 1))),
        )
        .withColumn("level", zeroifnull(weighted_mean("volume", "event_type")))
        .withColumn(
            "predicted_count",
            F.round(
                col("level")
                * seasonal_factor("time_of_day")
                * seasonal_factor("is_weekend"),
                6,
            ),
        )
        .filter((hour >= start) & (hour < start + horizon))
        .select("event_type", "event_hour", "predicted_count")
    )
