"""Shared streaming utilities: query startup, single-writer enforcement and exactly-once appends."""

import threading
from collections.abc import Callable, Sequence
from contextlib import ExitStack, suppress
from dataclasses import dataclass

from py4j.protocol import Py4JError
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from millrace.operators.pruning import build_date_predicate
from millrace.session import parallelism, temporary_settings
from millrace.storage.catalog import digest
from millrace.storage.dated import DatePartitionedTable
from millrace.storage.keyed import KeyedTable
from millrace.storage.lease import AlreadyRunningError, leased
from millrace.storage.paths import SharedPath
from millrace.storage.scratch import kept
from millrace.storage.warehouse import Table

# State that never expires must be stored on disk and checkpointed as a changelog rather than as full snapshots.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class MicroBatch:
    """Micro-batch metadata. `redone` marks a retry, where an earlier attempt may already have written rows."""

    id: str
    redone: bool


def start_job(
    stream: DataFrame,
    handler: Callable[[DataFrame, MicroBatch], None],
    targets: Sequence[Table | DatePartitionedTable | KeyedTable],
    checkpoint_dir: str,
    interval: str | None = None,
    *,
    stateful: bool = False,
) -> StreamingQuery:
    """Start a query that calls `handler` for each micro-batch. The handler must be idempotent across retries.

    The job is the only writer of its `targets`: it creates them if they are missing and compacts keyed
    tables between batches. A `stateful` stream stores its state in RocksDB and runs in update mode, emitting
    the rows that each batch changed.
    """
    spark = stream.sparkSession
    target_ids = [
        f"{target.name}@{digest(target.warehouse.root)}" for target in targets
    ]
    for query in spark.streams.active:
        if conflicts := set(target_ids) & set((query.name or "").split()):
            raise AlreadyRunningError(
                f"a running job already writes {', '.join(sorted(conflicts))}"
            )
    attempts = SharedPath(spark, checkpoint_dir) / "attempts"

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(
            batch_df,
            MicroBatch(
                f"{digest(attempts.absolute())}-{batch_id}",
                _record_attempt(attempts, batch_id),
            ),
        )
        for target in targets:
            if isinstance(target, KeyedTable):
                target.tidy()

    writer = (
        stream.writeStream.queryName(" ".join(target_ids))
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("update" if stateful else "append")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .foreachBatch(run_batch)
    )
    with ExitStack() as leases:
        for target in targets:
            leases.enter_context(leased(target.folder))
            target.create_if_missing()
        with temporary_settings(spark, _state_settings(spark) if stateful else {}):
            query = writer.start()
        threading.Thread(
            target=_hold_leases_until_terminated,
            args=(leases.pop_all(), query),
            daemon=True,
        ).start()
    return query


def _hold_leases_until_terminated(leases: ExitStack, query: StreamingQuery) -> None:
    # Query failures propagate to the caller awaiting the query. If the JVM has exited, its leases are already released.
    with suppress(Py4JError, OSError), leases, suppress(StreamingQueryException):
        query.awaitTermination()


def _state_settings(spark: SparkSession) -> dict[str, str]:
    defaults = {
        name: value
        for name, value in _ROCKSDB_STATE_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    return {**defaults, "spark.sql.shuffle.partitions": str(parallelism(spark))}


def _record_attempt(attempts_dir: SharedPath, batch_id: int) -> bool:
    """Record the started batch's ID as the name of a single marker file. Return True if this is a retry."""
    marker = attempts_dir / str(batch_id)
    if marker.exists():
        return True
    if previous_markers := attempts_dir.glob():
        previous_markers[0].rename(marker)
    else:
        marker.touch()
    return False


def append_idempotently(
    table: Table | DatePartitionedTable,
    df: DataFrame,
    batch: MicroBatch,
    keys: Sequence[str],
) -> None:
    """Idempotently append a micro-batch to a table with a `load_id` column.

    A retry appends only the rows that earlier attempts did not write. Rows with equal `keys` must be
    identical; they are compared as a multiset, so duplicates in the input are preserved.
    """
    df = df.withColumn("load_id", lit(batch.id))
    keys = list(keys)
    if not batch.redone:
        table.append(df)
        return
    with kept(df):
        existing = (
            table.read(build_date_predicate(df, table.date_column))
            if isinstance(table, DatePartitionedTable)
            else table.read()
        )
        already_written = existing.filter(col("load_id") == batch.id)
        missing_keys = df.select(*keys).exceptAll(already_written.select(*keys))
        table.append(missing_keys.join(df.dropDuplicates(keys), keys))


def finish(*queries: StreamingQuery) -> None:
    """Wait for self-terminating queries to finish. If one fails, stop the others and propagate its error."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
