"""Analytics jobs that read from a dataset directory. Jobs that write tables use a scratch warehouse."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from millrace.events.codec import accepted_events
from millrace.events.payload import ACTIVITY, CHECKOUT, LOG, METRIC
from millrace.events.serving import get_latest_deliveries
from millrace.insights import cancellation, forecast, operations, revenue, users
from millrace.sources.datasets import read_dataset
from millrace.storage.warehouse import Warehouse

TRAINING_CUTOFF = datetime(2026, 3, 16, tzinfo=UTC)


def _read_deduplicated_events(
    spark: SparkSession, data_dir: str, payload_of: str | None = None
) -> DataFrame:
    """Read the history, deduplicated by event id so retries are not double-counted.

    A retry may change an event's type, so rows cannot be filtered before deduplication. To reduce the
    shuffle size, payloads are kept only for the event type given by `payload_of`.
    """
    pruned_payload = when(col("event_type") == payload_of, col("payload"))
    return get_latest_deliveries(
        read_dataset(spark, data_dir, "event_history").withColumn(
            "payload", pruned_payload
        )
    )


def activity_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily users at each stage of the ordered funnel: login, search, view, checkout."""
    return users.compute_funnel(
        _read_deduplicated_events(spark, data_dir, payload_of=ACTIVITY)
    )


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily user retention, with cohorts defined by first activity date."""
    return users.retention(_read_deduplicated_events(spark, data_dir))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and weekly active users from one stored sketch per date."""
    sketch_table = users.user_sketches_table(Warehouse.scratch(spark))
    users.store_daily_users(
        read_dataset(spark, data_dir, "event_history"), sketch_table
    )
    return users.active_users(sketch_table.read())


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of users linked by shared IP addresses."""
    return users.find_linked_user_groups(read_dataset(spark, data_dir, "event_history"))


def checkout_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate checkout revenue by currency, day and producer, with subtotals."""
    return revenue.compute_revenue_rollup(
        _read_deduplicated_events(spark, data_dir, payload_of=CHECKOUT)
    )


def correlation_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group events into request traces by correlation id."""
    return operations.build_traces(
        _read_deduplicated_events(spark, data_dir, payload_of=LOG)
    )


def application_metric_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly statistics for application metrics."""
    return operations.aggregate_hourly_metrics(
        _read_deduplicated_events(spark, data_dir, payload_of=METRIC)
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 producer latency per day and producer."""
    return operations.estimate_latency_percentiles(
        _read_deduplicated_events(spark, data_dir)
    )


def error_log_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly errors per component and flag hours far above the component's median."""
    return operations.detect_error_anomalies(
        _read_deduplicated_events(spark, data_dir, payload_of=LOG)
    )


def event_volume_forecast(
    spark: SparkSession, data_dir: str, start: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast a week of hourly volume from the history and join it with actual counts from the topics."""
    horizon = timedelta(weeks=1)
    served_events = get_latest_deliveries(
        accepted_events(read_dataset(spark, data_dir, "event_records"), ["event_type"])
    )
    actuals = forecast.count_hourly_events(
        served_events, start, start + horizon
    ).withColumnRenamed("event_count", "actual_count")
    return forecast.forecast_volume(
        _read_deduplicated_events(spark, data_dir), start, horizon
    ).join(actuals, ["event_type", "event_hour"])


def order_cancellation_model(
    spark: SparkSession, data_dir: str, split_at: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train a cancellation model on orders before `split_at` and score the orders from then on."""
    orders = read_dataset(spark, data_dir, "source_orders")
    model = cancellation.cancellation_model_table(Warehouse.scratch(spark))
    cancellation.train(orders.filter(col("created_at") < split_at), model)
    return cancellation.score(orders.filter(col("created_at") >= split_at), model)
