"""Metric downsampling for long-term retention."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, max_by

from millrace.functions.json import canonical_json
from millrace.functions.times import HOUR, truncate_to_period, utc_date
from millrace.metrics.series import finite_samples, deduplicate_samples
from millrace.operators.keyed import latest_per_key
from millrace.operators.pruning import collect_distinct_dates
from millrace.storage.dated import DatePartitionedTable
from millrace.storage.scratch import kept


def hourly_rollup(samples: DataFrame) -> DataFrame:
    """Aggregate samples by series and hour, without adjusting for counter resets."""
    deduped = deduplicate_samples(
        finite_samples(samples),
        metric=col("metric"),
        labels_json=canonical_json(col("labels")),
    )
    return deduped.groupBy(
        "metric",
        "labels_json",
        truncate_to_period(col("sampled_at"), HOUR).alias("sample_hour"),
    ).agg(
        count("*").alias("sample_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        avg("value").alias("avg_value"),
        max_by("value", "sampled_at").alias("closing_value"),
    )


def upsert_rollup(samples: DataFrame, table: DatePartitionedTable) -> None:
    """Upsert hourly rollups into the table, keeping a stored row if its sample count exceeds the new row's."""

    def merge(stored: DataFrame) -> DataFrame:
        combined = stored.withColumn("is_new", lit(False)).unionByName(
            rollups.withColumn("is_new", lit(True))
        )
        return latest_per_key(
            combined,
            ["metric", "labels_json", "sample_hour"],
            ["sample_count", "is_new"],
        )

    with kept(
        hourly_rollup(samples).withColumn("sample_date", utc_date(col("sample_hour")))
    ) as rollups:
        table.rewrite(collect_distinct_dates(rollups, "sample_date"), merge)
