"""Helpers for comparing results and building test inputs. All events, people and addresses are synthetic."""

import importlib
import itertools
import json
import math
import pkgutil
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import millrace
from millrace import schemas
from millrace.plain_sql import plain_sql
from millrace.storage.catalog import Catalog
from millrace.storage.paths import SharedPath

PYTHON_TOPIC = "app.python.events.v1"
PHP_TOPIC = "app.php.events.v1"
BASE_TIME = datetime(2026, 3, 20, 12, tzinfo=UTC)


def _find_queries_with_sql():
    queries_by_name = {}
    for package in pkgutil.iter_modules(millrace.__path__):
        package_dir = Path(millrace.__path__[0], package.name)
        if (package_dir / "queries.py").exists() and (package_dir / "sql").exists():
            module = importlib.import_module(f"millrace.{package.name}.queries")
            names = sorted(file.stem for file in package_dir.glob("sql/*.sql"))
            queries_by_name |= {
                name: getattr(module, name) for name in names if hasattr(module, name)
            }
    return {
        name: query
        for name, query in queries_by_name.items()
        if query.__module__.endswith(".queries")
    }


QUERIES_WITH_SQL = _find_queries_with_sql()


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return tuple(map(_normalize_value, value)) if isinstance(value, list) else value


def _sort_key(value):
    if isinstance(value, tuple):
        return repr([_sort_key(item) for item in value])
    return f"{value + 0.0:.5e}" if isinstance(value, float) else repr(value)


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows in a deterministic order, converting timestamps to naive UTC and lists to tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    values = [
        column.to_pylist()
        for column in (result.select(columns) if columns else result).columns
    ]
    return sorted((_normalize_value(list(row)) for row in zip(*values)), key=_sort_key)


def _values_equal(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_values_equal, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_same_rows(actual, expected) -> None:
    actual, expected = (
        sorted(r, key=_sort_key) if isinstance(r, list) else collect_sorted_rows(r)
        for r in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_equal(
            actual_row, expected_row
        ), f"got {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(expected)


def run_sql(data_dir, sql: str) -> pa.Table:
    connection = duckdb.connect()
    connection.sql("SET timezone = 'UTC'")
    for name in schemas.DATASET_SCHEMAS:
        if Path(data_dir, f"{name}.parquet").exists():
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.sql(sql).to_arrow_table()


def assert_matches_sql(spark, data_dir, query_name: str) -> pa.Table:
    """Assert that a query matches its reference SQL on `data_dir` and return the result."""
    actual = QUERIES_WITH_SQL[query_name](spark, str(data_dir)).toArrow()
    expected = run_sql(data_dir, plain_sql(query_name))
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
    return actual


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(spark, action) -> int:
    """Run an action and return the total number of rows its tasks read from files and caches."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return sum(stage.inputRecords() for stage in get_stage_metrics(spark, job_group))


def get_stage_metrics(spark, job_group: str) -> list:
    """Return the metrics for each stage in a job group. A streaming query's job group is its run ID."""
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def hook_before_commit_steps(monkeypatch, hook) -> None:
    """Call `hook` before each commit step that modifies a table's files or catalog entries."""
    reentrancy_guard = []

    def patch_method(cls, method_name):
        original_method = getattr(cls, method_name)

        def wrapper(*args):
            if not reentrancy_guard:
                reentrancy_guard.append(method_name)
                try:
                    hook()
                finally:
                    reentrancy_guard.clear()
            return original_method(*args)

        monkeypatch.setattr(cls, method_name, wrapper)

    for cls, method_names in {
        SharedPath: ("touch", "rename"),
        Catalog: ("publish_table", "publish_view"),
    }.items():
        for method_name in method_names:
            patch_method(cls, method_name)


def crash_at_each_commit_step(monkeypatch, job, check) -> int:
    """Rerun a job until it succeeds, injecting a failure one commit step later each time. Call `check` after each run."""
    for attempt in itertools.count(1):
        step_counter = itertools.count(1)

        def inject_failure(step_counter=step_counter, fail_at_step=attempt):
            if next(step_counter) == fail_at_step:
                raise InterruptedError("made-up stop")

        try:
            with monkeypatch.context() as patch:
                hook_before_commit_steps(patch, inject_failure)
                job()
            return attempt
        except InterruptedError:
            continue
        finally:
            check()


def local_path(location) -> Path:
    return Path(str(location).removeprefix("file:"))


def _create_arrow_table(ddl: str, rows) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, schema)


def create_df(spark, ddl: str, rows) -> DataFrame:
    return spark.createDataFrame(
        _create_arrow_table(ddl, rows), StructType.fromDDL(ddl)
    )


def write_rows(path: Path, ddl: str, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_create_arrow_table(ddl, rows), path)


def write_datasets(folder: Path, **datasets) -> str:
    for name, rows in datasets.items():
        write_rows(folder / f"{name}.parquet", schemas.DATASET_SCHEMAS[name], rows)
    return str(folder)


def at(seconds: float = 0) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds)


def naive_timestamp(seconds: float = 0) -> datetime:
    return at(seconds).replace(tzinfo=None)


def iso_timestamp(seconds: float = 0) -> str:
    return naive_timestamp(seconds).isoformat(timespec="milliseconds") + "Z"


def make_uuid(number: int) -> str:
    return f"00000000-0000-4000-8000-{number:012d}"


def make_event(number: int = 1, seconds: float = 0, **fields) -> dict:
    """Build an event with valid defaults. Overrides in `fields` may make it invalid."""
    return {
        "event_id": make_uuid(number),
        "event_type": "user.activity",
        "event_version": 1,
        "producer": "python-generator",
        "occurred_at": iso_timestamp(seconds),
        "ingested_at": iso_timestamp(seconds + 0.25),
        "correlation_id": make_uuid(0),
        "partition_key": "7",
        "payload": {"action": "login"},
    } | fields


def make_kafka_record(
    offset: int,
    value,
    partition: int = 0,
    topic: str = PYTHON_TOPIC,
    seconds: float = 0,
) -> tuple:
    serialized_value = (
        value if value is None or isinstance(value, str) else json.dumps(value)
    )
    return ("key", serialized_value, topic, partition, offset, at(seconds))


def records(*values) -> list[tuple]:
    return [make_kafka_record(offset, value) for offset, value in enumerate(values)]


def make_history_row(
    offset: int, number: int | None = None, seconds: float = 0, **fields
) -> dict:
    time_fields = {
        "occurred_at": at(seconds),
        "ingested_at": at(seconds + 0.25),
        "event_date": at(seconds).date(),
    }
    kafka_metadata = {
        "source_topic": PYTHON_TOPIC,
        "kafka_partition": 0,
        "kafka_offset": offset,
    }
    return (
        make_event(offset if number is None else number)
        | time_fields
        | kafka_metadata
        | fields
    )


def order(order_id: int, customer_id=1, status="created", amount="10.00") -> dict:
    return {
        "id": order_id,
        "customer_id": customer_id,
        "status": status,
        "amount": amount,
    }


def customer(customer_id: int, status="active", **fields) -> dict:
    contact_fields = {
        "email": f"c{customer_id}@example.test",
        "full_name": f"Customer {customer_id}",
    }
    return {"id": customer_id, **contact_fields, "status": status} | fields


def change(op: str, before=None, after=None, seconds: float = 0) -> dict:
    return {
        "before": before,
        "after": after,
        "source": {"ts_ms": round(at(seconds).timestamp() * 1000)},
        "op": op,
    }
