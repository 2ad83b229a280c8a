"""The hourly job: test the sources, build and test the models, then scan the serving tables."""

import uuid
from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from millrace import tables
from millrace.marts.customers import customer_orders
from millrace.marts.events import event_hourly
from millrace.marts.staging import stg_customers, stg_events, stg_orders
from millrace.quality import checks
from millrace.quality.model_tests import MODEL_TESTS
from millrace.quality.scan import Verdict, scan_serving_tables
from millrace.session import create_local_dataframe, run_concurrently
from millrace.storage.warehouse import Warehouse
from millrace.tables import ServingTables

_STAGING = {
    "events_realtime": stg_events,
    "orders_current": stg_orders,
    "customers_current": stg_customers,
}

# Mart name -> (target table, transformation, upstream staging models).
_MARTS = {
    "fct_event_hourly": (tables.fct_event_hourly, event_hourly, ["stg_events"]),
    "dim_customer_orders": (
        tables.dim_customer_orders,
        customer_orders,
        ["stg_customers", "stg_orders"],
    ),
}

RELATIONS = (*_STAGING, *(model.name for model in _STAGING.values()), *_MARTS)


class _BuildReport:
    """Tracks the outcome of every model and test in a build."""

    def __init__(self) -> None:
        self.nodes: dict[str, tuple[str, int | None]] = {}
        for relation in RELATIONS:
            model_nodes = [] if relation in _STAGING else [relation]
            self.nodes |= dict.fromkeys(
                model_nodes + self._tests_of(relation), ("skip", None)
            )

    def examine(self, relations: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Count and test relations in one Spark job, and return those that pass all their tests."""
        if not relations:
            return {}
        checks_by_relation = {
            name: [
                checks.row_count(),
                *(test.as_check() for test in MODEL_TESTS.get(name, [])),
            ]
            for name in relations
        }
        for name, outcome, observed, _ in checks.run_checks(
            relations, checks_by_relation
        ).collect():
            node = name.removesuffix(".row_count")
            if node in self.nodes:
                self.nodes[node] = (outcome if node == name else "pass", int(observed))
        return {
            name: df
            for name, df in relations.items()
            if self.all_pass(self._tests_of(name))
        }

    def all_pass(self, nodes: list[str]) -> bool:
        return all(self.nodes[node][0] == "pass" for node in nodes)

    @staticmethod
    def _tests_of(relation: str) -> list[str]:
        return [f"{relation}.{test.name}" for test in MODEL_TESTS.get(relation, [])]


def _build_staging(
    serving: ServingTables, sources: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Publish the sources' staging views. The returned DataFrames use the given snapshots, excluding later writes."""
    for name in sources:
        _STAGING[name].publish(serving.by_name()[name])
    return {_STAGING[name].name: _STAGING[name](df) for name, df in sources.items()}


def _build_marts(
    staging_models: Mapping[str, DataFrame], warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Rebuild each mart whose upstream staging models are all available."""

    def build_mart(name: str) -> DataFrame:
        table, transform, inputs = _MARTS[name]
        table(warehouse).replace(
            transform(*(staging_models[model] for model in inputs))
        )
        return table(warehouse).read()

    ready = [
        name
        for name, (_, _, inputs) in _MARTS.items()
        if staging_models.keys() >= set(inputs)
    ]
    return dict(
        zip(
            ready,
            run_concurrently(
                warehouse.spark, *(partial(build_mart, name) for name in ready)
            ),
        )
    )


def build_models(serving: ServingTables, warehouse: Warehouse) -> None:
    """Build all views and marts without testing them."""
    _build_marts(_build_staging(serving, serving.read()), warehouse)


def publish_models(warehouse: Warehouse) -> None:
    """Register a warehouse's existing serving tables, views and marts in a new session's catalog."""
    for name, source in ServingTables.of(warehouse).by_name().items():
        if source.exists():
            _STAGING[name].publish(source)
    for table, _, _ in _MARTS.values():
        if table(warehouse).exists():
            table(warehouse).open()


def build_and_test(
    serving: ServingTables, warehouse: Warehouse, scanned_at: datetime
) -> Verdict:
    """Run the hourly job and append its outcomes to `quality.build_results`.

    If a relation fails a test, its downstream models are skipped and left unchanged, so bad data does not
    propagate. The scan runs only if every test passed.
    """
    report = _BuildReport()
    valid_sources = report.examine(serving.read())
    valid_staging = report.examine(_build_staging(serving, valid_sources))
    report.examine(_build_marts(valid_staging, warehouse))

    scan_outcome = ("skip", None)
    if report.all_pass(list(report.nodes)):
        scan = scan_serving_tables(
            valid_sources, scanned_at, tables.scan_results(warehouse)
        )
        failed_check_count = scan.results.filter(col("outcome") == "fail").count()
        scan_outcome = ("pass" if scan.passed else "fail", failed_check_count)
    report.nodes["quality_scan"] = scan_outcome

    build_id = str(uuid.uuid4())
    results_table = tables.build_results(warehouse)
    rows = [
        (build_id, scanned_at, node, *result) for node, result in report.nodes.items()
    ]
    results_table.append(
        create_local_dataframe(warehouse.spark, rows, results_table.schema)
    )
    results_df = (
        results_table.read()
        .filter(col("build_id") == build_id)
        .select("node", "outcome", "observed")
    )
    return Verdict(results_df, report.all_pass(list(report.nodes)))
