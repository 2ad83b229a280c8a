"""Assistant jobs that run on a dataset directory. Jobs that need tables load them into a scratch warehouse."""

import logging
import re
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace import tables
from millrace.assistant import answers, ask, policy, replay
from millrace.assistant.guard import QueryGuard
from millrace.context.embedding import WORD_DIMENSIONS, word_embedder
from millrace.events.serving import upsert_events
from millrace.plans.hourly_build import RELATIONS, build_models
from millrace.plans.index_refresh import refresh_index
from millrace.plans.queries import load_serving_tables
from millrace.sources.datasets import dataset_path, read_dataset
from millrace.storage.paths import SharedPath
from millrace.storage.warehouse import MissingTableError, Warehouse

BATCH_TIME_LIMIT_SECONDS = 3_600

TOP_KEYS_SQL = (
    "SELECT partition_key, COUNT(*) AS event_count FROM analytics.events_realtime "
    "WHERE partition_key IS NOT NULL GROUP BY partition_key ORDER BY event_count DESC, partition_key;"
)

_log = logging.getLogger(__name__)


def _read_requests(spark: SparkSession, data_dir: str, endpoint: str) -> DataFrame:
    return read_dataset(spark, data_dir, "assistant_requests").filter(
        col("endpoint") == endpoint
    )


def guard_over_events(spark: SparkSession, data_dir: str) -> QueryGuard:
    """Load only the event serving table, and return a guard for batch queries on it."""
    upsert_events(
        read_dataset(spark, data_dir, "event_records"),
        tables.events_realtime(Warehouse.scratch(spark)),
    )
    return QueryGuard(spark, BATCH_TIME_LIMIT_SECONDS)


def guard_over_all_tables(spark: SparkSession, data_dir: str) -> QueryGuard:
    """Load the serving tables, build the views and marts, and return a guard for batch queries on them."""
    warehouse = Warehouse.scratch(spark)
    build_models(load_serving_tables(warehouse, data_dir), warehouse)
    return QueryGuard(spark, BATCH_TIME_LIMIT_SECONDS)


def sql_policy_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every logged statement against the read-only policy."""
    validated_df = policy.validate_statements(
        _read_requests(spark, data_dir, "sql"), "sql_text"
    )
    return validated_df.select(
        "request_id", col("reason").isNull().alias("accepted"), "reason", "safe_sql"
    )


def model_reply_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each logged model reply as a direct answer, a query, a rejection or an error."""
    routed_df = ask.route_replies(_read_requests(spark, data_dir, "ask"))
    return routed_df.select("request_id", "route", "answer", "safe_sql", "reason")


def ask_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retrieved sources and reply route for every logged question."""
    if not SharedPath(spark, dataset_path(data_dir, "stored_chunks")).exists():
        raise MissingTableError(
            f"there is no context index in {data_dir}; refresh the index first"
        )
    questions, index = (
        read_dataset(spark, data_dir, name) for name in ("questions", "stored_chunks")
    )
    plans = ask.plan_requests(
        _read_requests(spark, data_dir, "ask"), questions, index, ask.logged_replies
    )
    return plans.select("request_id", "route", "answer", "safe_sql", "source_paths")


def ask_with_evidence(
    spark: SparkSession,
    data_dir: str,
    load_model: Callable[[], answers.ChatModel] = answers.load_quoting_model,
) -> DataFrame:
    """Answer each logged question from its logged plan, including SQL results and sources retrieved by question text."""
    index = tables.context_index(Warehouse.scratch(spark))
    read = partial(read_dataset, spark, data_dir)
    embed = word_embedder(read("word_vectors"))
    guard = guard_over_all_tables(spark, data_dir)
    refresh_index(read("workspace_files"), embed, index)
    requests = _read_requests(spark, data_dir, "ask").select(
        "request_id", "question_id", "model_reply"
    )
    answers_df = answers.answer_texts(
        read("questions"), index, embed, WORD_DIMENSIONS, load_model, guard, requests
    )
    return answers_df.drop("question_id", "error")


def guarded_query_run(
    spark: SparkSession, data_dir: str, statement: str = TOP_KEYS_SQL
) -> DataFrame:
    """Run an ad-hoc statement through the read-only guard and return its result rows."""
    referenced_tables = set(re.findall(r"\w+", statement.lower())) & set(RELATIONS)
    create_guard = (
        guard_over_events
        if referenced_tables <= {"events_realtime"}
        else guard_over_all_tables
    )
    result = create_guard(spark, data_dir).run(statement)
    _log.info("%d rows from: %s", result.row_count, result.sql)
    return result.rows


def logged_sql_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every logged statement that passes the policy and return its result rows or error."""
    accepted_df = (
        sql_policy_screen(spark, data_dir)
        .filter("accepted")
        .select("request_id", "safe_sql")
    )
    return replay.run_statements(
        accepted_df, guard_over_all_tables(spark, data_dir)
    ).drop("safe_sql")
