"""Filter out replayed Kafka records by partition and offset."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from millrace.storage.scratch import stage


def filter_new_offsets(
    batch: DataFrame, stored: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate `batch` on `partition_cols` and `kafka_offset`, and drop the offsets already in `stored`.

    Only stored offsets within the batch's offset ranges are shuffled, regardless of the size of `stored`.
    The batch is read twice.
    """
    partition_cols, key_cols = list(partition_cols), [*partition_cols, "kafka_offset"]
    offset = col("kafka_offset")
    ranges, _ = stage(
        batch.groupBy(*partition_cols).agg(
            F.min(offset).alias("low"), F.max(offset).alias("high")
        )
    )
    existing = (
        stored.select(*key_cols)
        .join(ranges, partition_cols)
        .filter(offset.between(col("low"), col("high")))
    )
    return batch.dropDuplicates(key_cols).join(existing, key_cols, "left_anti")
