"""Run ad-hoc SQL restricted to the serving tables and marts.

This protects against mistakes and unsafe LLM-generated SQL. Restricting a user's access to data also
requires storage-level access control.
"""

import re
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from millrace.assistant.policy import validate_statements
from millrace.storage.scratch import scratch_folder
from millrace.storage.warehouse import MissingTableError

READABLE_DATABASES = ("analytics", "marts")
TIME_LIMIT_SECONDS = 15.0

# JVM reflection functions. Guarded sessions unregister them, so they are unavailable however their names are spelled.
_HOST_FUNCTIONS = ("reflect", "try_reflect", "java_method")

# Allowed leaf plan nodes that read no stored data. `range` is excluded because its tasks keep running
# after their job has been cancelled.
_CONSTANT_RELATIONS = {
    "OneRowRelation",
    "LocalRelation",
    "ResolvedInlineTable",
    "CTERelationRef",
    "UnionLoopRef",
}

_TOKEN_SYNTAX_ERROR_PATTERN = (
    r"\[PARSE_SYNTAX_ERROR\] Syntax error at or near (end of input|'[^\d']+'[.:])"
)


class RefusedQueryError(ValueError):
    """Raised when a statement is rejected before execution. `reason` identifies the violated rule."""

    def __init__(self, reason: str, detail: str = ""):
        super().__init__(f"{reason}: {detail}" if detail else reason)
        self.reason = reason


class QuerySyntaxError(RefusedQueryError):
    """Raised when a statement is rejected for its syntax or a function name, regardless of its literal values."""


@dataclass(frozen=True)
class QueryResult:
    sql: str
    rows: DataFrame
    row_count: int


def first_line(error: Exception) -> str:
    return str(error).strip().partition("\n")[0]


class GuardedSession:
    """An isolated session that sees the caller's tables as of its first read, but not the caller's temporary views."""

    def __init__(self, spark: SparkSession):
        self._reader = spark.newSession()
        self._reader.conf.set("spark.sql.runSQLOnFiles", "false")
        self._reader.conf.set("spark.sql.variable.substitute", "false")
        self._reader.conf.set("spark.sql.session.timeZone", "UTC")
        self._reader.conf.set(
            "spark.sql.shuffle.partitions",
            spark.conf.get("spark.sql.shuffle.partitions"),
        )
        self._reader.catalog.setCurrentDatabase(READABLE_DATABASES[0])
        self._state = self._reader._jsparkSession.sessionState()
        for name in _HOST_FUNCTIONS:
            self._state.functionRegistry().dropFunction(
                self._state.sqlParser().parseFunctionIdentifier(name)
            )

    def prepare(self, safe_sql: str) -> DataFrame:
        """Plan a validated statement without executing it. Reject anything other than a query on allowed tables."""
        try:
            # `sql` executes commands eagerly, so first check that the statement parses as a query.
            self._state.sqlParser().parseQuery(safe_sql)
        except ParseException as error:
            detail = first_line(error)
            error_class = (
                QuerySyntaxError
                if re.match(_TOKEN_SYNTAX_ERROR_PATTERN, detail)
                else RefusedQueryError
            )
            raise error_class("not_a_query", detail) from None
        except AnalysisException as error:
            raise RefusedQueryError("unresolved", first_line(error)) from None
        try:
            query = self._reader.sql(safe_sql)
        except ParseException as error:
            raise RefusedQueryError("not_a_query", first_line(error)) from None
        except AnalysisException as error:
            missing_function = (
                (error.getMessageParameters() or {})
                .get("routineName", "")
                .rpartition(".")[2]
            )
            if missing_function.strip("`").lower() in _HOST_FUNCTIONS:
                raise QuerySyntaxError("host_code") from None
            raise RefusedQueryError("unresolved", first_line(error)) from None
        _check_sources(query._jdf.queryExecution().analyzed())
        return query

    def prepare_for_each(
        self, params_df: DataFrame, sql_prefix: str, sql_suffix: str
    ) -> DataFrame:
        """Plan one lateral join that binds each `value` in `params_df` between `sql_prefix` and `sql_suffix`.

        Return each parameter row joined to its result rows, which are stored in the `found` struct.
        """
        probe_df = self.prepare(
            f"{sql_prefix}CAST(NULL AS {params_df.schema['value'].dataType.simpleString()}){sql_suffix}"
        )
        if not probe_df._jdf.queryExecution().analyzed().deterministic():
            raise RefusedQueryError("not_repeatable")
        view = f"cases_{uuid.uuid4().hex}"
        params_df.toDF(
            *(f"{view}_{name}" for name in params_df.columns)
        ).createGlobalTempView(view)
        database = params_df.sparkSession.conf.get("spark.sql.globalTempDatabase")
        try:
            from_clause = f"{database}.{view}, LATERAL ({sql_prefix}{view}_value{sql_suffix}) AS {view}_rows"
            joined_df = self._reader.sql(
                f"SELECT {view}.*, struct({view}_rows.*) FROM {from_clause}"
            )
        finally:
            params_df.sparkSession.catalog.dropGlobalTempView(view)
        return joined_df.toDF(*params_df.columns, "found")


class QueryGuard:
    """Runs statements with a timeout, each against the current state of the tables."""

    def __init__(self, spark: SparkSession, time_limit: float = TIME_LIMIT_SECONDS):
        self.spark, self.time_limit = spark, time_limit

    def connect(self) -> GuardedSession:
        if not self.spark.catalog.databaseExists(READABLE_DATABASES[0]):
            raise MissingTableError("there are no serving tables to query yet")
        return GuardedSession(self.spark)

    def run(self, statement: str) -> QueryResult:
        """Validate and execute a statement. Results are written to scratch storage, so they need not fit in memory."""
        statement_df = self.spark.range(0, 1, numPartitions=1).select(
            lit(statement).cast("string").alias("text")
        )
        validation = validate_statements(statement_df, "text").first()
        if validation["reason"]:
            raise RefusedQueryError(validation["reason"])
        query = self.connect().prepare(validation["safe_sql"])
        # Query results can have duplicate column names, but Parquet files cannot.
        renamed_df = query.toDF(*(f"column_{n}" for n in range(len(query.columns))))
        output_path = str(scratch_folder(self.spark, "query") / "rows")
        with self.timed():
            renamed_df.write.parquet(output_path)
        results = self.spark.read.schema(renamed_df.schema).parquet(output_path)
        return QueryResult(
            validation["safe_sql"], results.toDF(*query.columns), results.count()
        )

    @contextmanager
    def timed(self) -> Iterator[None]:
        """On timeout, cancel the Spark jobs started by this thread within the block and raise TimeoutError."""
        sc = self.spark.sparkContext
        tag = f"guarded-{uuid.uuid4().hex}"
        done = threading.Event()
        timed_out = threading.Event()

        def cancel_on_timeout() -> None:
            # A query can span several jobs, so keep cancelling in case a cancellation lands between two of them.
            while not done.wait(0.2 if timed_out.is_set() else self.time_limit):
                timed_out.set()
                sc.cancelJobsWithTag(tag)

        sc.addJobTag(tag)
        threading.Thread(target=cancel_on_timeout, daemon=True).start()
        try:
            yield
        except Exception as error:
            if timed_out.is_set():
                raise TimeoutError(
                    f"the query was cancelled after {self.time_limit:g} seconds"
                ) from error
            raise
        finally:
            done.set()
            sc.removeJobTag(tag)


def _check_sources(plan) -> None:
    node_name = plan.nodeName()
    if node_name == "SubqueryAlias" and (
        database := plan.identifier().qualifier().mkString(".")
    ):
        if database.lower().removeprefix("spark_catalog.") not in READABLE_DATABASES:
            raise RefusedQueryError("forbidden_table", f"{database}.{plan.alias()}")
        return
    if node_name == "ScriptTransformation":
        raise RefusedQueryError("host_code")
    children = [
        nodes.apply(i)
        for nodes in (plan.children(), plan.subqueries())
        for i in range(nodes.size())
    ]
    if not children and node_name not in _CONSTANT_RELATIONS:
        raise RefusedQueryError("forbidden_table", node_name)
    for node in children:
        _check_sources(node)
