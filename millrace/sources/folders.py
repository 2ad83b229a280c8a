"""Read a directory of files into a DataFrame.

Spark's `binaryFile` source silently skips names that begin with `_` or `.`, which would drop files such
as `__init__.py` and `_sources.yml`. Instead, executors list and read files through Arrow's filesystem API.
"""

import os
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count_if, lit

from millrace.session import parallelism
from millrace.storage.scratch import stage

_ENTRY_SCHEMA = pa.schema([("path", pa.string()), ("is_folder", pa.bool_())])


def read_folder(
    spark: SparkSession, root: str, path_filter: Column | None = None
) -> DataFrame:
    """Recursively read the files under `root`, a local path or URI accessible to all executors.

    Returns each file's relative `path` and `content`. `path_filter` is a predicate on `path`; files that do not
    match are never opened.
    """
    location = root if "://" in root else os.path.abspath(root)

    def resolve_filesystem() -> tuple[fs.FileSystem, str]:
        filesystem, base_path = fs.FileSystem.from_uri(location)
        return filesystem, base_path.rstrip("/") + "/"

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_filesystem()
        for batch in batches:
            for directory in batch["path"].to_pylist():
                entries = [
                    {
                        "path": entry.path.removeprefix(base_path),
                        "is_folder": not entry.is_file,
                    }
                    for entry in filesystem.get_file_info(
                        fs.FileSelector(base_path + directory)
                    )
                    if entry.type in (fs.FileType.File, fs.FileType.Directory)
                ]
                yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_filesystem()
        for batch in batches:
            for path in batch["path"].to_pylist():
                with filesystem.open_input_file(base_path + path) as file:
                    yield pa.record_batch({"path": [path], "content": [file.read()]})

    dirs_df = spark.range(0, 1, numPartitions=1).select(lit("").alias("path"))
    listing_dfs = []
    while True:
        entries_df, metrics = stage(
            dirs_df.mapInArrow(list_entries, "path string, is_folder boolean"),
            folders=count_if("is_folder"),
        )
        listing_dfs.append(entries_df)
        if not metrics["folders"]:
            break
        dirs_df = entries_df.filter("is_folder").repartition(
            min(metrics["folders"], parallelism(spark)), "path"
        )

    files_df = reduce(DataFrame.union, listing_dfs).filter("NOT is_folder")
    if path_filter is not None:
        files_df = files_df.filter(path_filter)
    return files_df.repartition(parallelism(spark), "path").mapInArrow(
        read_files, "path string, content binary"
    )
