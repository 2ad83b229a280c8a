"""Intermediate results, kept under `spark.checkpoint.dir` so that they outlive any executor."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from millrace.session import is_local_mode, temporary_settings
from millrace.storage.paths import SharedPath


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = f"{tempfile.gettempdir()}/millrace-{uuid.uuid4().hex}"
        SharedPath(spark, root).make_temporary(folder=True)
    if not checkpoint_dir:
        sc.setCheckpointDir(root)
    return root


def scratch_folder(spark: SparkSession, purpose: str) -> SharedPath:
    """Create an empty temporary directory that exists for the lifetime of the application."""
    folder = (
        SharedPath(spark, _shared_root(spark))
        / f"millrace-{purpose}-{uuid.uuid4().hex}"
    )
    folder.make_temporary(folder=True)
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame so that a plan can reuse it without recomputation."""
    _shared_root(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Materialize `rows` as temporary Parquet; return the staged DataFrame and its metrics, including `row_count`.

    Iterative jobs use this instead of `checkpoint`: metrics are collected during the write, and Spark plans
    the next iteration from actual file sizes instead of a size estimate inflated by every join.
    """
    spark = rows.sparkSession
    path = str(scratch_folder(spark, "stage") / "rows")
    observation = Observation()
    aggregates = {"row_count": count("*"), **metrics}
    rows.observe(
        observation, *(expr.alias(name) for name, expr in aggregates.items())
    ).write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path), observation.get


@contextmanager
def kept(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the context. Lost blocks are recomputed from lineage."""
    # Cache compression costs more than it saves for data that is read only once or twice.
    with temporary_settings(
        rows.sparkSession, {"spark.sql.inMemoryColumnarStorage.compressed": "false"}
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
