"""Run the scheduled jobs against a dataset directory. Each loads a scratch warehouse and runs once."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millrace import tables
from millrace.cdc.decode import CUSTOMERS, ORDERS
from millrace.cdc.state import apply_changes
from millrace.context.embedding import word_embedder
from millrace.events.serving import upsert_events
from millrace.plans.hourly_build import build_and_test
from millrace.plans.index_refresh import refresh_index
from millrace.plans.reconciliation import reconcile_counts
from millrace.quality.queries import SCANNED_AT
from millrace.session import run_concurrently
from millrace.sources.datasets import read_dataset
from millrace.storage.warehouse import Warehouse
from millrace.tables import ServingTables

_log = logging.getLogger(__name__)


def load_serving_tables(warehouse: Warehouse, data_dir: str) -> ServingTables:
    """Load the three serving tables from the records in `data_dir`."""
    serving = ServingTables.of(warehouse)
    read = partial(read_dataset, warehouse.spark, data_dir)
    run_concurrently(
        warehouse.spark,
        lambda: upsert_events(read("event_records"), serving.events),
        lambda: apply_changes(read(ORDERS.records), ORDERS, serving.orders),
        lambda: apply_changes(read(CUSTOMERS.records), CUSTOMERS, serving.customers),
    )
    return serving


def hourly_build_and_test(
    spark: SparkSession, data_dir: str, scanned_at: datetime = SCANNED_AT
) -> DataFrame:
    """Run the hourly job and return the outcome of every model, test and scan."""
    warehouse = Warehouse.scratch(spark)
    validation = build_and_test(
        load_serving_tables(warehouse, data_dir), warehouse, scanned_at
    )
    _log.info("The hourly build %s", "passed" if validation.passed else "failed")
    return validation.results


def daily_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and serving row counts. The extracts are static, so no retries are needed."""
    serving = ServingTables.of(Warehouse.scratch(spark))
    read = partial(read_dataset, spark, data_dir)
    targets = [(ORDERS, serving.orders), (CUSTOMERS, serving.customers)]
    run_concurrently(
        spark,
        *(
            partial(apply_changes, read(source.records), source, table)
            for source, table in targets
        )
    )
    readers = {
        source.table: (partial(read, source.extract), table.read)
        for source, table in targets
    }
    validation = reconcile_counts(readers, attempts=1)
    _log.info(
        "The count reconciliation %s", "passed" if validation.passed else "failed"
    )
    return validation.results


def context_index_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The context index after the workspace files have replaced the stored chunks."""
    index = tables.context_index(Warehouse.scratch(spark))
    read = partial(read_dataset, spark, data_dir)
    index.replace(read("stored_chunks"))
    report = refresh_index(
        read("workspace_files"), word_embedder(read("word_vectors")), index
    )
    _log.info(
        "The index holds %d chunks of %d selected files",
        report.chunk_count,
        report.file_count,
    )
    return index.read().drop("embedding")
