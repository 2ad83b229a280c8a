"""Execute a DataFrame of validated SQL statements through the guard.

Query planning happens on the driver and usually costs more than execution, so work is shared where possible. Among
statements that differ only in their trailing LIMIT, only the one with the highest limit runs, and the others reuse its
first rows. Large groups that differ only in a literal run as a single join (see `forms`). The remaining statements,
and any whose shared execution failed, are fetched in pages and planned unchanged, a few per job. Rejected query
fingerprints are cached so they are not planned again with different literals. All results are written by executors.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import batched, chain

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    sequence,
    shiftright,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from millrace.assistant.forms import (
    TRAILING_LIMIT_PATTERN,
    plan_template_join,
    with_query_template,
    wording,
)
from millrace.assistant.guard import (
    GuardedSession,
    QueryGuard,
    RefusedQueryError,
    QuerySyntaxError,
    first_line,
)
from millrace.operators.keyed import lookup_join, top_per_key
from millrace.session import create_local_dataframe, run_concurrently
from millrace.storage.paths import SharedPath
from millrace.storage.scratch import checkpoint, scratch_folder, stage

JOBS_PER_PAGE = 256
# Spark re-plans the whole job after each stage completes, and uses one thread per runnable stage.
STATEMENTS_PER_JOB = 4
# A join costs as much as several statements, so templates with few literals are not rewritten.
JOIN_THRESHOLD = 8

_RESULT_SCHEMA = "statement_id string, place bigint, row_json string, error string"
_ROW_JSON_EXPR = "to_json({}, map('ignoreNullFields', 'false')) AS row_json"
_NO_LIMIT = 2**63 - 1
_QUERY_ERRORS = (RefusedQueryError, TimeoutError, PySparkException, Py4JJavaError)


@dataclass(frozen=True)
class _StatementRunner:
    guard: QueryGuard
    session: GuardedSession
    folder: SharedPath
    at_once: int
    refused_wordings: dict[str, str] = field(default_factory=dict)

    def join_forms(self, statements: DataFrame) -> DataFrame:
        """Run one join per template with more than `JOIN_THRESHOLD` statements. Return the remaining statements."""
        templates = (
            statements.filter(col("form").isNotNull())
            .groupBy("form")
            .agg(
                F.min("safe_sql").alias("example"),
                F.max("row_limit").alias("row_limit"),
                count("*").alias("size"),
            )
            .filter(col("size") > JOIN_THRESHOLD)
        )
        for page in batched(templates.toLocalIterator(), JOBS_PER_PAGE):
            join_jobs = (partial(self._join, template, statements) for template in page)
            run_concurrently(self.guard.spark, *join_jobs, at_once=self.at_once)
        return statements.join(
            self.outcomes().filter(col("place").isNull()), "statement_id", "left_anti"
        )

    def _join(self, template: Row, statements: DataFrame) -> None:
        """Write a template's results and an empty completion marker per executed statement. Write nothing on failure."""
        with suppress(*_QUERY_ERRORS):
            if plan := plan_template_join(
                self.session,
                template["example"],
                statements.filter(col("form") == template["form"]),
            ):
                params_df, results = plan
                json_df = results.selectExpr(
                    "statement_id", "row_limit", _ROW_JSON_EXPR.format("found")
                )
                ranked_df = top_per_key(
                    json_df,
                    ["statement_id"],
                    ["row_json"],
                    template["row_limit"],
                    "rank",
                )
                limited_df = ranked_df.filter("rank <= row_limit").selectExpr(
                    "statement_id", "rank - 1L AS place", "row_json"
                )
                with self.guard.timed():
                    self.write(
                        limited_df.unionByName(
                            params_df.select("statement_id"), allowMissingColumns=True
                        )
                    )

    def run_as_written(self, statements: DataFrame) -> None:
        # Spark reuses identical subplans within a job, so sort to batch statements with a common prefix together.
        fingerprinted_df = statements.select(
            "statement_id", "safe_sql", wording("safe_sql").alias("wording")
        )
        sorted_df = fingerprinted_df.orderBy("wording", "safe_sql")
        for errors in _run_paginated(
            sorted_df, STATEMENTS_PER_JOB, self.run, _RESULT_SCHEMA, self.at_once
        ):
            self.write(errors)

    def run(self, *statements: Row) -> list[tuple]:
        """Run statements in a single job, retrying them individually if it fails. Return one row per failed statement."""
        select_exprs, plans, errors = (
            [
                "monotonically_increasing_id() AS place",
                _ROW_JSON_EXPR.format("struct(*)"),
            ],
            {},
            {},
        )
        for statement_id, safe_sql, fingerprint in statements:
            if fingerprint in self.refused_wordings:
                errors[statement_id] = self.refused_wordings[fingerprint]
                continue
            try:
                plans[statement_id] = self.session.prepare(safe_sql).selectExpr(
                    f"'{statement_id}' AS statement_id", *select_exprs
                )
            except _QUERY_ERRORS as error:
                errors[statement_id] = first_line(error)
                if fingerprint and isinstance(error, QuerySyntaxError):
                    self.refused_wordings[fingerprint] = errors[statement_id]
        if plans and self._error_of(
            reduce(DataFrame.union, plans.values()).hint("rebalance")
        ):
            errors |= {
                statement_id: self._error_of(results)
                for statement_id, results in plans.items()
            }
        return [
            (statement_id, None, None, error)
            for statement_id, error in errors.items()
            if error
        ]

    def _error_of(self, results: DataFrame) -> str | None:
        try:
            with self.guard.timed():
                self.write(results)
        except _QUERY_ERRORS as error:
            return first_line(error)
        return None

    def write(self, results: DataFrame) -> None:
        results.write.parquet(str(self.folder / uuid.uuid4().hex))

    def outcomes(self) -> DataFrame:
        """Read all results written so far."""
        return (
            self.guard.spark.read.schema(_RESULT_SCHEMA)
            .option("recursiveFileLookup", "true")
            .parquet(str(self.folder))
        )


def _run_paginated(
    df: DataFrame,
    rows_per_job: int,
    run_batch: Callable[..., list[tuple]],
    schema_ddl: str,
    max_concurrency: int,
) -> Iterator[DataFrame]:
    """Call `run_batch` on batches of `rows_per_job` rows, yielding one DataFrame of results per page of calls."""
    spark = df.sparkSession
    for page in batched(batched(df.toLocalIterator(), rows_per_job), JOBS_PER_PAGE):
        batch_results = run_concurrently(
            spark,
            *(partial(run_batch, *rows) for rows in page),
            at_once=max_concurrency,
        )
        yield create_local_dataframe(
            spark, list(chain(*batch_results)), StructType.fromDDL(schema_ddl)
        )


def _with_row_numbers(results: DataFrame) -> DataFrame:
    """Derive `row_no` from `place`, which holds the partition ID in its upper bits and the row offset in its lower bits."""
    results = results.withColumn(
        "slice", struct("statement_id", shiftright("place", 33).alias("partition"))
    )
    window = Window.partitionBy("slice.statement_id").orderBy("slice.partition")
    offsets = (
        results.groupBy("slice")
        .count()
        .withColumn("start", F.sum("count").over(window) - col("count") + 1)
    )
    return lookup_join(results, offsets, "slice").withColumn(
        "row_no", col("start") + col("place") % 2**33
    )


def _with_max_limit_id(statements: DataFrame) -> DataFrame:
    """Add `row_limit` and `widest_id`, the ID of the otherwise identical statement with the highest limit."""
    limit = coalesce(
        regexp_extract("safe_sql", TRAILING_LIMIT_PATTERN, 1).try_cast("bigint"),
        lit(_NO_LIMIT),
    )
    query_window = Window.partitionBy(
        regexp_replace("safe_sql", TRAILING_LIMIT_PATTERN, " LIMIT 0")
    )
    max_limit_id = first("statement_id").over(
        query_window.orderBy(desc("row_limit"), "statement_id")
    )
    return statements.withColumn("row_limit", limit).withColumn(
        "widest_id", max_limit_id
    )


def _count_digits(number: Column) -> Column:
    return length(number.cast("string"))


def _apply_row_limits(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Join each request to the error or first `row_limit` rows of its `source_id`. Unmatched requests get one null row."""
    # Include the digit count in the join key so a small limit is not compared with every row of a large result.
    exploded_df = requests.withColumn(
        "digits", explode(sequence(lit(1), _count_digits(col("row_limit"))))
    )
    row_no = zeroifnull("row_no")
    digits = col("digits")
    keys_match = (col("source_id") == col("statement_id")) & (
        digits == _count_digits(row_no)
    )
    joined_df = exploded_df.join(
        results, keys_match & (row_no <= col("row_limit")), "left"
    )
    return joined_df.filter(col("statement_id").isNotNull() | (digits == 1))


def run_statements(
    requests: DataFrame, guard: QueryGuard, max_concurrency: int = 4
) -> DataFrame:
    """Execute each request's `safe_sql` and return one row per result row, with `row_no` and `row_json`.

    An empty result produces one row of nulls. A failed statement reports its `error` without affecting the others.
    As usual in SQL, row order and the rows selected by LIMIT are only deterministic with ORDER BY.
    """
    keyed_requests = checkpoint(
        requests.selectExpr(
            "struct(*) AS request", "sha2(safe_sql, 256) AS statement_id"
        )
    )
    distinct_statements = (
        keyed_requests.select("statement_id", "request.safe_sql").dropna().distinct()
    )
    statements, _ = stage(with_query_template(_with_max_limit_id(distinct_statements)))
    has_max_limit = col("statement_id") == col("widest_id")

    runner = _StatementRunner(
        guard, guard.connect(), scratch_folder(guard.spark, "replay"), max_concurrency
    )
    runner.run_as_written(runner.join_forms(statements.filter(has_max_limit)))
    # A lower limit may exclude the row that failed the highest-limit statement, so errors are never reused.
    failed_df = (
        runner.outcomes()
        .filter(col("error").isNotNull())
        .selectExpr("statement_id AS widest_id", "error")
    )
    source_id = when(col("error").isNull(), col("widest_id")).otherwise(
        col("statement_id")
    )
    resolved_df = lookup_join(statements, failed_df, "widest_id").withColumn(
        "source_id", source_id
    )
    runner.run_as_written(resolved_df.filter(col("source_id") != col("widest_id")))

    request_limits = lookup_join(
        keyed_requests,
        resolved_df.select("statement_id", "source_id", "row_limit"),
        "statement_id",
    )
    request_limits = request_limits.select(
        "request", "source_id", zeroifnull("row_limit").alias("row_limit")
    )
    results = _with_row_numbers(
        runner.outcomes().filter("place IS NOT NULL OR error IS NOT NULL")
    )
    return _apply_row_limits(request_limits, results).select(
        "request.*", "row_no", "row_json", "error"
    )
