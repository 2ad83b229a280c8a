"""Read and write topic records in Kafka or Parquet. Both sources return the columns of `schemas.RECORD_SCHEMA`."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace import schemas
from millrace.functions.text import decode_utf8
from millrace.session import parallelism

# Per-core micro-batch limits, which bound how much of a backlog is reprocessed after a failure.
BATCH_BYTES_PER_CORE = 256 * 2**20
BATCH_RECORDS_PER_CORE = 2_000_000


def kafka_options(
    bootstrap_servers: str, topics: Sequence[str], cores: int
) -> dict[str, str]:
    """Build reader options that subscribe to exactly these topics, starting from the earliest offsets."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribePattern": "|".join(re.escape(topic) for topic in topics),
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": str(BATCH_RECORDS_PER_CORE * cores),
        # Split the offset range of a hot topic partition across multiple tasks.
        "minPartitions": str(cores),
    }


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the record schema."""
    return kafka_df.select(
        decode_utf8(col("key")).alias("record_key"),
        decode_utf8(col("value")).alias("record_value"),
        "topic",
        col("partition").alias("kafka_partition"),
        col("offset").alias("kafka_offset"),
        col("timestamp").alias("appended_at"),
    )


def to_kafka_rows(records_df: DataFrame) -> DataFrame:
    """Convert records to the schema expected by Spark's Kafka sink."""
    return records_df.select(
        "topic", col("record_key").alias("key"), col("record_value").alias("value")
    )


def stream_kafka(
    spark: SparkSession, bootstrap_servers: str, topics: Sequence[str], **options: str
) -> DataFrame:
    """Stream topics from Kafka. Requires the `spark-sql-kafka` package on the classpath."""
    reader_options = (
        kafka_options(bootstrap_servers, topics, parallelism(spark)) | options
    )
    return from_kafka_rows(
        spark.readStream.format("kafka").options(**reader_options).load()
    )


def publish_to_kafka(records_df: DataFrame, bootstrap_servers: str) -> None:
    """Publish records to their topics with at-least-once delivery. Requires the `spark-sql-kafka` package."""
    writer_options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "kafka.compression.type": "zstd",
    }
    to_kafka_rows(records_df).write.format("kafka").options(**writer_options).save()


def stream_record_files(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream records from existing and newly arriving Parquet files in a directory."""
    reader = spark.readStream.schema(schemas.RECORD_SCHEMA)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    return reader.option(
        "maxBytesPerTrigger", BATCH_BYTES_PER_CORE * parallelism(spark)
    ).parquet(path)


def write_topic_folders(records_df: DataFrame, output_dir: str) -> DataFrame:
    """Write records to a new directory, partitioned by topic, and read them back."""
    records_df.write.partitionBy("topic").parquet(output_dir)
    return (
        records_df.sparkSession.read.schema(records_df.schema)
        .parquet(output_dir)
        .select(*records_df.columns)
    )
