"""The command line. A command ends with status 1 if a check failed and 2 if it was refused."""

import argparse
import importlib
import json
import sys
import tomllib
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial
from pathlib import Path
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace import schemas, tables
from millrace.assistant.answers import answer_texts
from millrace.assistant.guard import TIME_LIMIT_SECONDS, QueryGuard, RefusedQueryError
from millrace.cdc.decode import CHANGE_LOGS, CUSTOMERS, ORDERS, ChangeLog
from millrace.cdc.feeds import to_snapshot_records
from millrace.context import documents, retrieval
from millrace.context.embedding import (
    WORD_DIMENSIONS,
    Embedder,
    model_embedder,
    word_embedder,
)
from millrace.events import erasure, flow, history
from millrace.events.codec import EVENT_TOPICS, encode_events
from millrace.events.serving import rebuild_serving
from millrace.marts.customers import LiveCustomerOrders
from millrace.marts.events import LiveEventHourly
from millrace.plans import hourly_build, index_refresh, reconciliation
from millrace.quality.reconcile import repair_from_snapshot
from millrace.quality.scan import Verdict, scan_serving_tables
from millrace.session import build_session, create_local_dataframe
from millrace.sources import topics
from millrace.sources.databases import read_source_table
from millrace.sources.datasets import stream_dataset
from millrace.sources.folders import read_folder
from millrace.storage.keyed import KeyedTable
from millrace.storage.lease import AlreadyRunningError
from millrace.storage.warehouse import MissingTableError, Warehouse
from millrace.streaming import activity, checkouts, ingest, marts
from millrace.streaming.runner import finish

_CHANGE_LOGS_BY_TABLE = {log.table: log for log in CHANGE_LOGS}
_MAX_DISPLAY_ROWS = 100
_EVENTS_DATASET = "event_records"

# The jobs of `follow`: how each is started, the records it reads, and its further arguments.
_STREAMING_JOBS = {
    "unique-events": (
        ingest.start_event_dedup,
        [_EVENTS_DATASET],
        [tables.unique_events],
    ),
    "event-hourly": (marts.start_event_hourly, [_EVENTS_DATASET], [LiveEventHourly.of]),
    "customer-orders": (
        marts.start_customer_orders,
        [ORDERS.records, CUSTOMERS.records],
        [LiveCustomerOrders.of],
    ),
    "sessions": (
        activity.start_activity_spans,
        [_EVENTS_DATASET],
        [activity.activity_spans],
    ),
    "error-rate": (
        activity.start_log_windows,
        [_EVENTS_DATASET],
        [activity.log_windows],
    ),
    "checkout-orders": (
        checkouts.start_checkout_matching,
        [_EVENTS_DATASET, ORDERS.records],
        [checkouts.CheckoutMatches.of],
    ),
    "checkouts": (
        checkouts.start_checkout_enrichment,
        [_EVENTS_DATASET],
        [
            lambda warehouse: tables.customers_current(warehouse).read,
            checkouts.enriched_checkouts,
        ],
    ),
}

Arguments = argparse.Namespace


def _show(rows: DataFrame) -> None:
    rows.show(_MAX_DISPLAY_ROWS, truncate=False)


def _show_or_save(rows: DataFrame, folder: str | None) -> None:
    if folder:
        rows.write.parquet(folder)
    else:
        _show(rows)


def _report(verdict: Verdict) -> bool:
    _show(verdict.results)
    return verdict.passed


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _read_parquet(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    return spark.read.schema(schemas.DATASET_SCHEMAS[dataset]).parquet(path)


def _read_record_stream(
    spark: SparkSession, args: Arguments, topic_names: Sequence[str]
) -> DataFrame:
    if args.kafka:
        return topics.stream_kafka(spark, args.kafka, topic_names)
    return topics.stream_record_files(spark, args.records)


def _source_table(
    spark: SparkSession, args: Arguments, location: str, log: ChangeLog
) -> DataFrame:
    if location.startswith("jdbc:"):
        options = (
            tomllib.loads(args.source_options.read_text()).get(log.table, {})
            if args.source_options
            else {}
        )
        return read_source_table(
            spark, location, log.table, schemas.DATASET_SCHEMAS[log.extract], **options
        )
    return _read_parquet(spark, location, log.extract)


def _get_current_table(warehouse: Warehouse, log: ChangeLog) -> KeyedTable:
    return (
        tables.orders_current(warehouse)
        if log is ORDERS
        else tables.customers_current(warehouse)
    )


def _build_embedder(spark: SparkSession, args: Arguments) -> Embedder:
    if args.embedding_model:
        return model_embedder(args.embedding_model, args.dimensions)
    return word_embedder(
        _read_parquet(spark, args.word_vectors, "word_vectors"), args.dimensions
    )


def _build_question_df(spark: SparkSession, args: Arguments) -> DataFrame:
    schema = StructType.fromDDL("question_id bigint, question string, max_sources int")
    return create_local_dataframe(spark, [(0, args.question, args.max_sources)], schema)


def ingest_events(warehouse: Warehouse, args: Arguments) -> None:
    """Stream events into the serving table and the history."""
    records = _read_record_stream(warehouse.spark, args, EVENT_TOPICS)
    targets = tables.events_realtime(warehouse), tables.event_history(warehouse)
    finish(
        ingest.start_event_ingest(
            records, *targets, warehouse.progress("events"), args.every
        )
    )


def ingest_strictly(warehouse: Warehouse, args: Arguments) -> None:
    """Stream events that keep the contract into a table, and all other records into the quarantine."""
    records = _read_record_stream(warehouse.spark, args, EVENT_TOPICS)
    targets = tables.valid_events(warehouse), tables.quarantine(warehouse)
    finish(
        ingest.start_strict_ingest(
            records, *targets, warehouse.progress("strict-events"), args.every
        )
    )


def ingest_changes(warehouse: Warehouse, args: Arguments) -> None:
    """Stream a change log into its current-state table, after a snapshot of its source if one is given."""
    log = _CHANGE_LOGS_BY_TABLE[args.table]
    start = ingest.start_change_ingest
    if args.source:
        start = partial(
            ingest.start_snapshot_then_log,
            partial(_source_table, warehouse.spark, args, args.source, log),
        )
    records = _read_record_stream(warehouse.spark, args, [log.topic])
    table = _get_current_table(warehouse, log)
    finish(start(records, log, table, warehouse.progress(log.table), args.every))


def follow(warehouse: Warehouse, args: Arguments) -> None:
    """Keep a live mart or another derived table current from the topics."""
    start, datasets, arguments = _STREAMING_JOBS[args.job]
    spark = warehouse.spark
    topics_of = {_EVENTS_DATASET: EVENT_TOPICS} | {
        log.records: [log.topic] for log in CHANGE_LOGS
    }
    if args.kafka:
        streams = [
            topics.stream_kafka(spark, args.kafka, topics_of[name]) for name in datasets
        ]
    else:
        streams = [stream_dataset(spark, args.data, name) for name in datasets]
    finish(
        start(
            *streams,
            *(make(warehouse) for make in arguments),
            warehouse.progress(args.job),
            args.every,
        )
    )


def build(warehouse: Warehouse, args: Arguments) -> bool:
    """Build and test the views and marts, then scan the serving tables."""
    return _report(
        hourly_build.build_and_test(
            tables.ServingTables.of(warehouse), warehouse, args.at
        )
    )


def scan(warehouse: Warehouse, args: Arguments) -> bool:
    """Run the quality checks on the serving tables."""
    serving = tables.ServingTables.of(warehouse).read()
    return _report(
        scan_serving_tables(serving, args.at, tables.scan_results(warehouse))
    )


def reconcile(warehouse: Warehouse, args: Arguments) -> bool:
    """Compare the row counts of the source databases with those of the serving tables."""
    read = partial(_source_table, warehouse.spark, args)
    pairs = {
        name: (
            partial(read, getattr(args, name), log),
            _get_current_table(warehouse, log).read,
        )
        for name, log in _CHANGE_LOGS_BY_TABLE.items()
    }
    return _report(
        reconciliation.reconcile_counts(
            pairs, args.max_delta, args.attempts, args.pause
        )
    )


def repair(warehouse: Warehouse, args: Arguments) -> None:
    """Make a current-state table equal to its source."""
    log = _CHANGE_LOGS_BY_TABLE[args.table]
    source = _source_table(warehouse.spark, args, args.source, log)
    _show(
        repair_from_snapshot(source, _get_current_table(warehouse, log))
        .groupBy("repair")
        .count()
    )


def reconcile_events(warehouse: Warehouse, args: Arguments) -> bool:
    """Check that every accepted record has reached the history and the serving table."""
    records = _read_parquet(warehouse.spark, args.records, _EVENTS_DATASET)
    written = tables.events_realtime(warehouse), tables.event_history(warehouse)
    return _report(flow.reconcile_records(records, *written))


def erase(warehouse: Warehouse, args: Arguments) -> None:
    """Remove from the history the events of the customers that a change log deletes."""
    customers = erasure.find_deleted_customers(
        _read_parquet(warehouse.spark, args.records, CUSTOMERS.records)
    )
    for day, rows in erasure.erase_customers(
        tables.event_history(warehouse), customers
    ).items():
        print(f"Removed {rows} rows from {day}")
    print(
        "Their old files stay on disk until the folders that `superseded` lists are removed"
    )


def rebuild_events(warehouse: Warehouse, _: Arguments) -> None:
    """Rebuild the event serving table from the history."""
    rebuild_serving(
        tables.event_history(warehouse).read(), tables.events_realtime(warehouse)
    )


def backfill(warehouse: Warehouse, args: Arguments) -> None:
    """Add to the history the replayed records that it lacks."""
    records = _read_parquet(warehouse.spark, args.records, "event_records")
    _show(
        history.backfill_history(records, tables.event_history(warehouse)).orderBy(
            "event_date"
        )
    )


def republish(warehouse: Warehouse, args: Arguments) -> None:
    """Publish a range of dates of the history again."""
    records = encode_events(
        history.read_date_range(tables.event_history(warehouse), args.first, args.last)
    )
    if args.kafka:
        topics.publish_to_kafka(records, args.kafka)
    else:
        topics.write_topic_folders(records, args.records)


def compact(warehouse: Warehouse, args: Arguments) -> None:
    """Merge the small files of the history."""
    print(
        f"Compacted {len(history.compact_history(tables.event_history(warehouse), args.through))} dates"
    )


def superseded(warehouse: Warehouse, _: Arguments) -> None:
    """List the folders that no table uses any more."""
    for folder in warehouse.superseded_folders():
        print(folder)


def refresh_index(warehouse: Warehouse, args: Arguments) -> None:
    """Chunk and embed a workspace folder into the context index."""
    files = read_folder(warehouse.spark, args.workspace, documents.is_indexed())
    embed = _build_embedder(warehouse.spark, args)
    index = tables.context_index(warehouse)
    if args.incremental and index.exists():
        _show(
            index_refresh.update_index(files, embed, index)
            .groupBy("index_action")
            .count()
        )
    else:
        report = index_refresh.refresh_index(files, embed, index)
        print(
            f"The index holds {report.chunk_count} chunks of {report.file_count} selected files"
        )


def search(warehouse: Warehouse, args: Arguments) -> None:
    """Show the chunks of the context index that are nearest to a question."""
    asked = _build_embedder(warehouse.spark, args)(
        _build_question_df(warehouse.spark, args), "question"
    )
    index = (
        tables.context_index(warehouse)
        .read()
        .select("path", "chunk_index", "kind", "embedding")
    )
    hits = retrieval.retrieve(asked, index, args.dimensions, ["path", "chunk_index"])
    _show(hits.drop("question_id").orderBy("hit_rank"))


def ask(warehouse: Warehouse, args: Arguments) -> None:
    """Have a language model answer a question, and print the answer with its SQL rows and sources as JSON."""
    spark = warehouse.spark
    index = tables.context_index(warehouse)
    hourly_build.publish_models(warehouse)
    guard = QueryGuard(spark, args.time_limit)
    embed = _build_embedder(spark, args)
    answered = answer_texts(
        _build_question_df(spark, args),
        index,
        embed,
        args.dimensions,
        args.chat_model,
        guard,
    )
    print(
        json.dumps(
            answered.drop("question_id").first().asDict(), ensure_ascii=False, indent=2
        )
    )


def sql(warehouse: Warehouse, args: Arguments) -> None:
    """Run one read-only statement on the serving tables and marts."""
    hourly_build.publish_models(warehouse)
    result = QueryGuard(warehouse.spark, args.time_limit).run(args.statement)
    _show_or_save(result.rows, args.out)
    print(f"{result.row_count} rows from: {result.sql}")


def snapshot(spark: SparkSession, args: Arguments) -> None:
    """Write a source table as snapshot records for ingest-changes to read."""
    log = _CHANGE_LOGS_BY_TABLE[args.table]
    topics.write_topic_folders(
        to_snapshot_records(_source_table(spark, args, args.source, log), log), args.out
    )


def run(spark: SparkSession, args: Arguments) -> None:
    """Run any job over a folder of datasets, and show or save its result."""
    package, _, name = args.job.partition(".")
    result = getattr(importlib.import_module(f"millrace.{package}.queries"), name)(
        spark, args.data
    )
    _show_or_save(result, args.out)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="millrace", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    on_warehouse = [
        ingest_events,
        ingest_strictly,
        ingest_changes,
        follow,
        build,
        scan,
        reconcile,
        repair,
    ]
    on_warehouse += [
        reconcile_events,
        rebuild_events,
        backfill,
        republish,
        compact,
        erase,
        superseded,
    ]
    on_warehouse += [refresh_index, search, ask, sql]
    commands = {}
    for handler in (*on_warehouse, snapshot, run):
        name, summary = handler.__name__.replace("_", "-"), handler.__doc__
        commands[handler] = subparsers.add_parser(
            name, help=summary, description=summary
        )
        commands[handler].set_defaults(handler=handler)

    def option(
        name: str, handlers: Sequence[Callable], text: str, **settings: object
    ) -> None:
        for handler in handlers:
            commands[handler].add_argument(name, help=text, **settings)

    streams = [ingest_events, ingest_strictly, ingest_changes, follow]
    for handler in (*streams, republish):
        transport = commands[handler].add_mutually_exclusive_group(required=True)
        transport.add_argument("--kafka", help="bootstrap servers")
        if handler is follow:
            transport.add_argument("--data", help="folder of datasets")
        else:
            transport.add_argument(
                "--records", help="folder of Parquet files of records"
            )

    loader = "module:function that loads a model, which maps"
    for handler in (refresh_index, search, ask):
        model = commands[handler].add_mutually_exclusive_group(required=True)
        model.add_argument("--word-vectors", help="Parquet table of word vectors")
        model.add_argument(
            "--embedding-model", help=f"{loader} texts to a matrix", type=resolve_name
        )

    source = "Parquet extract or JDBC URL"
    option("--warehouse", on_warehouse, "root folder of the tables", required=True)
    option(
        "--buckets",
        on_warehouse,
        "buckets of newly written tables (default: one per core)",
        type=int,
    )
    option(
        "table",
        [ingest_changes, repair, snapshot],
        "the captured table",
        choices=_CHANGE_LOGS_BY_TABLE,
    )
    option("job", [follow], "what to keep current", choices=_STREAMING_JOBS)
    option(
        "--every",
        streams,
        "keep running, with a batch every so often, such as '5 seconds'",
    )
    option(
        "--at",
        [build, scan],
        "scan time (default: now)",
        type=_instant,
        default=datetime.now(UTC),
    )
    option("--orders", [reconcile], source, required=True)
    option("--customers", [reconcile], source, required=True)
    option(
        "--max-delta",
        [reconcile],
        "tolerated difference in rows",
        type=int,
        default=reconciliation.MAX_COUNT_DELTA,
    )
    option(
        "--attempts",
        [reconcile],
        "how often to try",
        type=int,
        default=reconciliation.MAX_ATTEMPTS,
    )
    option(
        "--pause",
        [reconcile],
        "seconds between attempts",
        type=float,
        default=reconciliation.RETRY_DELAY_SECONDS,
    )
    option("--source", [repair, snapshot], source, required=True)
    option(
        "--source",
        [ingest_changes],
        f"{source} to take a snapshot of, once, before the log",
    )
    connecting = [ingest_changes, reconcile, repair, snapshot]
    option(
        "--source-options",
        connecting,
        "TOML file with a section of JDBC options per table",
        type=Path,
    )
    option(
        "--records",
        [backfill, reconcile_events, erase],
        "folder of Parquet files of records",
        required=True,
    )
    option("--first", [republish], "first date", type=date.fromisoformat, required=True)
    option("--last", [republish], "last date", type=date.fromisoformat, required=True)
    option("--through", [compact], "last date to compact", type=date.fromisoformat)
    option("--workspace", [refresh_index], "folder of files to index", required=True)
    option(
        "--incremental",
        [refresh_index],
        "embed only the new chunks",
        action="store_true",
    )
    option(
        "--dimensions",
        [refresh_index, search, ask],
        "length of the vectors",
        type=int,
        default=WORD_DIMENSIONS,
    )
    option(
        "--chat-model",
        [ask],
        f"{loader} a prompt to a reply",
        type=resolve_name,
        required=True,
    )
    option("question", [search, ask], "in plain words")
    option(
        "--max-sources",
        [search, ask],
        "number of hits",
        type=int,
        choices=range(1, retrieval.MAX_SOURCES + 1),
    )
    option("statement", [sql], "a SELECT or WITH query")
    option(
        "--time-limit",
        [ask, sql],
        "seconds until a query is cancelled",
        type=float,
        default=TIME_LIMIT_SECONDS,
    )
    option("--out", [snapshot], "new folder to write to", required=True)
    option("job", [run], "package and name, such as marts.fct_event_hourly")
    option("--data", [run], "folder of datasets", required=True)
    option(
        "--out",
        [run, sql],
        f"new folder for the whole result; without it, {_MAX_DISPLAY_ROWS} rows are shown",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        passed = args.handler(
            (
                Warehouse(spark, args.warehouse, args.buckets)
                if "warehouse" in args
                else spark
            ),
            args,
        )
    except (
        RefusedQueryError,
        MissingTableError,
        AlreadyRunningError,
        TimeoutError,
    ) as error:
        print(f"millrace: {error}", file=sys.stderr)
        return 2
    return 1 if passed is False else 0
