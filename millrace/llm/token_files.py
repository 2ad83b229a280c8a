"""Write flat token files and count the tokens of each document in them without an index.

A token file contains only token ids, with an end-of-document id after each document. Tasks scan blocks of the file
for that separator. A document may span many blocks, so a prefix scan over per-block summaries gives each block the
number of preceding documents and the end offset of the last one.
"""

import os
import uuid
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    element_at,
    explode,
    floor,
    lit,
    posexplode,
    sequence,
    size,
    when,
)
from xxhash import xxh3_128

from millrace.llm.corpus import (
    select_id_and_text,
    materialize_to_scratch,
    get_shuffle_partitions,
)
from millrace.llm.tokenizer import Tokenizer
from millrace.operators.running import Ordering, before, with_running_aggregates

# Blocks per split in the prefix scan, which has two levels so that no task processes all blocks of a huge file.
_BLOCKS_PER_SPLIT = 4096


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to an Arrow filesystem and a path within it."""
    scheme, separator, rest = path.partition(":/")
    return fs.FileSystem.from_uri(
        scheme + separator + quote(rest, safe="/:@")
        if separator
        else os.path.abspath(path)
    )


def write_token_files(
    docs: DataFrame, output_dir: str, tokenizer: Tokenizer
) -> DataFrame:
    """Tokenize each text in full and write one file per partition to a new directory shared by all executors.

    Returns a manifest with each row's `doc_id`, file `path` and `ordinal` in that file. A null text becomes an empty
    document. Every row is written, including those with a null or duplicate id, and other columns are ignored.

    A file is renamed into place only once complete, and its name includes a content hash, so a retried task
    overwrites its own output. If the retry sees its rows in a different order, only one of the two files is listed.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        (filesystem, base_dir), encode, hasher, doc_ids = (
            _resolve_filesystem(output_dir),
            tokenizer.encoder(),
            xxh3_128(),
            [],
        )
        separator = np.array(tokenizer.end_of_document, tokenizer.dtype).tobytes()
        filesystem.create_dir(base_dir)
        with filesystem.open_output_stream(
            temp_path := f"{base_dir}/.{uuid.uuid4().hex}", buffer_size=1 << 20
        ) as file:
            for batch in chain([first_batch], batches):
                doc_ids.append(pa.concat_arrays([batch["doc_id"]]))
                for text in batch["text"]:
                    tokens = (
                        encode(text.as_py()).astype(tokenizer.dtype).tobytes()
                        + separator
                    )
                    hasher.update(tokens)
                    file.write(tokens)
        filename = (
            f"tokens-{TaskContext.get().partitionId():05}-{hasher.hexdigest()}.bin"
        )
        filesystem.move(temp_path, f"{base_dir}/{filename}")
        doc_ids = pa.concat_arrays(doc_ids)
        paths = pa.repeat(f"{output_dir}/{filename}", len(doc_ids))
        yield pa.record_batch(
            {"doc_id": doc_ids, "path": paths, "ordinal": np.arange(len(doc_ids))}
        )

    return materialize_to_scratch(
        select_id_and_text(docs).mapInArrow(
            write_partition, "doc_id long, path string, ordinal long"
        )
    )


def list_token_files(spark: SparkSession, pattern: str) -> DataFrame:
    """List the `path` of every file in a directory or matching a glob, without reading file contents."""
    return spark.read.format("binaryFile").load(pattern).select("path")


def _find_separators(
    files: DataFrame, end_of_document: int, dtype: str, block_tokens: int
) -> DataFrame:
    """Return each block's token offset (`first`), its document `ends`, and whether the last is `unterminated`."""
    bytes_per_token = np.dtype(dtype).itemsize

    @arrow_udf("long")
    def count_tokens(paths: pa.Array) -> pa.Array:
        token_counts = []
        for path in paths.to_pylist():
            filesystem, file_path = _resolve_filesystem(path)
            with filesystem.open_input_file(file_path) as file:
                if file.size() % bytes_per_token:
                    raise ValueError(
                        f"{path} is not a whole number of {bytes_per_token}-byte tokens"
                    )
                token_counts.append(file.size() // bytes_per_token)
        return pa.array(token_counts, pa.int64())

    @arrow_udf("ends array<long>, unterminated boolean")
    def scan_blocks(
        paths: pa.Array, offsets: pa.Array, token_counts: pa.Array
    ) -> pa.Array:
        results = []
        for path, offset, n_tokens in zip(
            paths.to_pylist(), offsets.to_pylist(), token_counts.to_pylist()
        ):
            filesystem, file_path = _resolve_filesystem(path)
            with filesystem.open_input_file(file_path) as file:
                block = file.read_at(
                    min(block_tokens, n_tokens - offset) * bytes_per_token,
                    offset * bytes_per_token,
                )
            is_separator = np.frombuffer(block, dtype) == end_of_document
            unterminated = (
                offset + len(is_separator) == n_tokens and not is_separator[-1]
            )
            results.append(
                (
                    offset + np.flatnonzero(np.append(is_separator, unterminated)),
                    unterminated,
                )
            )
        return pa.array(
            results,
            pa.struct({"ends": pa.list_(pa.int64()), "unterminated": pa.bool_()}),
        )

    return (
        files.select("path")
        .dropna()
        .distinct()
        .withColumn("total", count_tokens.asNondeterministic()("path"))
        .filter("total > 0")
        .withColumn(
            "first", explode(sequence(lit(0), col("total") - 1, lit(block_tokens)))
        )
        .repartition(get_shuffle_partitions(files.sparkSession), "path", "first")
        .select("path", "first", scan_blocks("path", "first", "total").alias("found"))
        .select("path", "first", "found.*")
    )


def scan_documents(
    files: DataFrame,
    end_of_document: int,
    dtype: str = "<u2",
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Return one row per document in the token files listed in the `path` column.

    Each row has the file `path`, the document's `ordinal` in that file, its `start`, its `n_tokens` (excluding the
    separator), and whether it is `terminated`. Consecutive separators delimit an empty document, and tokens after a
    file's last separator form an unterminated one. Empty files and null paths yield no rows, duplicate paths are read
    once, and a file truncated mid-token raises an error. The files are read eagerly.
    """
    blocks = materialize_to_scratch(
        _find_separators(files, end_of_document, dtype, block_tokens)
    ).filter(size("ends") > 0)
    blocks_with_offsets = with_running_aggregates(
        blocks,
        Ordering(
            ["path"],
            ["first"],
            floor(col("first") / (block_tokens * _BLOCKS_PER_SPLIT)),
        ),
        earlier_documents=before(F.sum, size("ends").cast("long")),
        earlier_end=before(F.max, element_at("ends", -1)),
    )
    previous_ends = array_prepend(
        F.slice("ends", 1, size("ends") - 1), coalesce("earlier_end", lit(-1))
    )
    documents = blocks_with_offsets.select(
        "path",
        coalesce("earlier_documents", lit(0)).alias("earlier_documents"),
        when(col("unterminated"), element_at("ends", -1)).alias("end_of_file"),
        posexplode(
            arrays_zip(previous_ends.alias("previous"), col("ends").alias("end"))
        ).alias("place", "span"),
    )
    return documents.select(
        "path",
        (col("earlier_documents") + col("place")).alias("ordinal"),
        (col("span.previous") + 1).alias("start"),
        (col("span.end") - col("span.previous") - 1).alias("n_tokens"),
        (~col("span.end").eqNullSafe(col("end_of_file"))).alias("terminated"),
    )
