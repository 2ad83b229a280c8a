"""Corpus dataset readers and helpers shared by the corpus operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    desc,
    lit,
    make_valid_utf8,
    struct,
    to_json,
    xxhash64,
)

from millrace.operators.keyed import top_per_key
from millrace.session import temporary_settings
from millrace.sources.datasets import dataset_path
from millrace.storage.paths import SharedPath
from millrace.storage.scratch import scratch_folder

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# A Parquet file below this size usually has one row group, so it would be processed by a single task.
_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(dataset_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` dataset, repartitioning it across all cores if it is a single small file."""
    docs = read_table(spark, data_dir, "documents")
    files = docs.inputFiles()
    if (
        len(files) == 1
        and SharedPath(spark, dataset_path(data_dir, "documents")).usage().size
        < _ROW_GROUP_BYTES
    ):
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def sanitize_text(text: Column | str = "text") -> Column:
    """Convert text to valid UTF-8 and replace null with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))


def held_out() -> Column:
    """Return a predicate for the deterministic 25% holdout split. It is false for rows with a null `doc_id`."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, for operators that compare documents with each other.

    Rows with a null id cannot be referenced and are dropped. Among rows that share an id, the one with the greatest
    text is kept. Ids are counted first so that texts are shuffled only if there are duplicates.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    if (
        docs.groupBy("doc_id").agg(count("*").alias("rows")).filter("rows > 1").count()
        == 0
    ):
        return docs
    keyed_rows = docs.select("doc_id", struct("*").alias("row"))
    return top_per_key(
        keyed_rows, ["doc_id"], [desc("row.text"), xxhash64(to_json("row"))], 1, "rank"
    ).select("row.*")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _write_and_read(df: DataFrame, folder: SharedPath, *partition_by: str) -> DataFrame:
    spark = df.sparkSession
    with temporary_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        df.write.option("compression", "zstd").partitionBy(*partition_by).parquet(
            str(folder / "rows")
        )
    return spark.read.schema(df.schema).parquet(str(folder / "rows"))


def materialize_to_scratch(df: DataFrame) -> DataFrame:
    """Materialize `df` in shared scratch space and delete its shuffle files so they do not accumulate across phases."""
    return _write_and_read(df, scratch_folder(df.sparkSession, "corpus"))


@contextmanager
def settled(df: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Materialize `df` like `materialize_to_scratch`, and delete the scratch files when the context exits."""
    folder = scratch_folder(df.sparkSession, "corpus")
    try:
        yield _write_and_read(df, folder, *partition_by)
    finally:
        folder.remove_temporary()
