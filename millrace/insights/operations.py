"""Application observability: request traces, metrics, latency and error spikes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from millrace.events import payload
from millrace.functions.times import HOUR, truncate_to_period, millis_between
from millrace.operators.quantiles import median, with_ranks
from millrace.storage.scratch import checkpoint

ANOMALY_SCORE_THRESHOLD = 5
_LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def _with_hour(events: DataFrame) -> DataFrame:
    return events.withColumn("event_hour", truncate_to_period(col("occurred_at"), HOUR))


def build_traces(events: DataFrame) -> DataFrame:
    """Summarize each request across producers by correlation id: its time span, counts and first event."""
    summary = (
        events.dropna(subset="correlation_id")
        .groupBy("correlation_id")
        .agg(
            count("*").alias("event_count"),
            count_distinct("producer").alias("producer_count"),
            F.min(struct("occurred_at", "event_id", "event_type")).alias("first"),
            F.max("occurred_at").alias("ended_at"),
            count_if(payload.is_error_log()).alias("error_count"),
        )
    )
    return summary.select(
        "correlation_id",
        "event_count",
        "producer_count",
        col("first.occurred_at").alias("started_at"),
        "ended_at",
        col("first.event_id").alias("first_event_id"),
        col("first.event_type").alias("first_event_type"),
        "error_count",
    )


def aggregate_hourly_metrics(events: DataFrame) -> DataFrame:
    """Aggregate application readings per hour and metric, including an exact median."""
    group_cols = ["event_hour", "metric"]
    weight = col("readable")
    histogram = (
        _with_hour(events.filter(payload.is_type(payload.METRIC)))
        .select(
            "event_hour",
            payload.get_value("metric").alias("metric"),
            payload.metric_reading().alias("reading"),
        )
        .groupBy(*group_cols, "reading")
        .agg(
            count("reading").alias("readable"),
            count_if(col("reading").isNull()).alias("unreadable"),
        )
    )
    weighted_sum = F.sum(col("reading") * weight).cast("double")
    return (
        with_ranks(histogram, group_cols, "reading", weight)
        .groupBy(*group_cols)
        .agg(
            F.sum(weight).alias("reading_count"),
            F.sum("unreadable").alias("unreadable_count"),
            F.min("reading").cast("double").alias("min_value"),
            F.max("reading").cast("double").alias("max_value"),
            try_divide(weighted_sum, F.sum(weight)).alias("avg_value"),
            median("reading").cast("double").alias("median_value"),
        )
    )


def estimate_latency_percentiles(events: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 producer latency per date and producer, with at most 0.1% rank error."""
    latency = millis_between(col("occurred_at"), col("ingested_at"))
    quantiles = percentile_approx(latency, list(_LATENCY_QUANTILES.values()), 1_000)
    estimates = [quantiles[i].alias(name) for i, name in enumerate(_LATENCY_QUANTILES)]
    timestamped_events = events.dropna(subset="ingested_at")
    return timestamped_events.groupBy("event_date", "producer").agg(
        count("*").alias("event_count"), *estimates
    )


def detect_error_anomalies(events: DataFrame) -> DataFrame:
    """Score each component's hourly error count against its median, in median absolute deviations (MAD).

    Unlike the mean and standard deviation, the median and MAD are robust to the spikes being detected.
    Each component gets one row for every hour that has any event, with missing error counts filled with 0.
    """
    error_component = when(
        payload.is_error_log(), payload.get_value("component")
    ).alias("component")
    counts = checkpoint(
        _with_hour(events).groupBy(error_component, "event_hour").count()
    )
    all_hours = counts.select(collect_set("event_hour")).scalar()
    components = (
        counts.select("component").dropna().distinct().withColumn("hours", all_hours)
    )
    component_window = Window.partitionBy("component")
    deviation = col("error_count") - col("usual_count")
    return (
        components.select("component", explode("hours").alias("event_hour"))
        .join(counts, ["component", "event_hour"], "left")
        .select("component", "event_hour", zeroifnull("count").alias("error_count"))
        .withColumn("usual_count", F.median("error_count").over(component_window))
        .withColumn("spread", F.median(F.abs(deviation)).over(component_window))
        .withColumn("score", deviation / greatest("spread", lit(1.0)))
        .withColumn("anomalous", col("score") > ANOMALY_SCORE_THRESHOLD)
    )
