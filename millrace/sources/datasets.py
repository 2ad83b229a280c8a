"""Readers for input datasets, each stored in the data directory as a file or directory named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from millrace import schemas
from millrace.sources.topics import stream_record_files


def dataset_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(schemas.DATASET_SCHEMAS[name]).parquet(
        dataset_path(data_dir, name)
    )


def stream_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset of topic records as a streaming DataFrame."""
    # The file source requires a directory or a glob. The braces form a glob that also matches a single file.
    return stream_record_files(spark, dataset_path(data_dir, f"{{{name}}}"))
