"""Monitoring queries over a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from millrace import tables
from millrace.metrics import availability, rollup, throughput
from millrace.sources.datasets import read_dataset
from millrace.storage.warehouse import Warehouse


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "metric_samples")


def component_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monitored component's up/down status at every 15-second step."""
    return availability.availability(_samples(spark, data_dir))


def healthy_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count healthy targets at every step."""
    return availability.healthy_counts(_samples(spark, data_dir))


def target_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every outage with its start time, recovery time and duration."""
    return availability.outages(_samples(spark, data_dir))


def topic_record_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute records per second for each topic at every step."""
    return throughput.record_rates(_samples(spark, data_dir))


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag per topic and minute."""
    return throughput.consumer_lag(_samples(spark, data_dir))


def metric_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample all series to hourly resolution and write them to a scratch warehouse table."""
    table = tables.metric_hourly(Warehouse.scratch(spark))
    rollup.upsert_rollup(_samples(spark, data_dir), table)
    return table.read().drop("sample_date")
