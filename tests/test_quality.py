"""Test passing and failing cases for data quality checks, the hourly build and reconciliation."""

from datetime import timedelta
from decimal import Decimal

import pytest

from millrace import schemas, tables
from millrace.cdc.decode import CUSTOMERS, ORDERS
from millrace.cdc.state import apply_changes
from millrace.events.codec import accepted_events
from millrace.events.serving import to_serving_rows
from millrace.plain_sql import plain_sql
from millrace.plans import reconciliation
from millrace.plans.hourly_build import build_and_test
from millrace.quality import checks, queries
from millrace.quality.reconcile import repair_from_snapshot
from millrace.quality.scan import scan_serving_tables
from millrace.sources.datasets import read_dataset
from tests.support import (
    assert_same_rows,
    at,
    change,
    customer,
    make_event,
    create_df,
    order,
    get_physical_plan,
    make_kafka_record,
    records,
    collect_sorted_rows,
    run_sql,
    naive_timestamp,
)

ROW_SCHEMA = "id int, status string, amount decimal(12,2), seen timestamp_ntz"


def run_all_checks(df):
    suite = [
        checks.row_count(),
        checks.missing_count("id"),
        checks.duplicate_count("id"),
        checks.invalid_count("status", ["good"]),
        checks.invalid_value_count("status", ["good"]),
        checks.below_minimum_count("amount", 0),
        checks.freshness("seen", at(900), timedelta(minutes=15)),
    ]
    return checks.run_checks({"t": df}, {"t": suite})


@pytest.mark.parametrize(
    ("rows", "observed", "passing"),
    [
        ([], [0, 0, 0, 0, 0, 0, None], "-+++++-"),
        (
            [(1, None, Decimal(0), naive_timestamp(0.001))],
            [1, 0, 0, 0, 0, 0, 899.999],
            "+++++++",
        ),
        (
            [(1, "bad", Decimal("-0.01"), naive_timestamp())] * 3
            + [(None, "good", None, None)] * 2,
            [5, 2, 1, 3, 1, 3, 900],
            "+------",
        ),
    ],
)
def test_checks_report_observed_values_and_outcomes(spark, rows, observed, passing):
    results = run_all_checks(create_df(spark, ROW_SCHEMA, rows)).collect()
    assert [row["observed_value"] for row in results] == observed
    assert (
        "".join("+" if row["outcome"] == "pass" else "-" for row in results) == passing
    )


def test_checks_on_same_table_share_one_scan(spark, tmp_path):
    create_df(spark, ROW_SCHEMA, [(1, "good", None, None)]).write.parquet(
        str(tmp_path / "t")
    )
    assert (
        get_physical_plan(
            run_all_checks(spark.read.parquet(str(tmp_path / "t")))
        ).count("FileScan")
        == 1
    )


def test_quality_scan_matches_sql_on_sample_data(spark, data_dir):
    results_df = queries.serving_quality_scan(spark, data_dir)
    assert_same_rows(
        results_df.drop("scan_id", "details"),
        run_sql(data_dir, plain_sql("serving_check_outcomes")),
    )
    assert len(set(collect_sorted_rows(results_df, "scan_id"))) == 1


@pytest.fixture
def serving(spark, warehouse):
    """Return serving tables that pass every quality check."""
    serving_tables = tables.ServingTables.of(warehouse)
    serving_tables.events.upsert(
        to_serving_rows(
            accepted_events(
                create_df(spark, schemas.RECORD_SCHEMA, records(make_event(1)))
            )
        )
    )
    apply_changes(
        create_df(spark, schemas.RECORD_SCHEMA, records(change("c", after=order(1)))),
        ORDERS,
        serving_tables.orders,
    )
    apply_changes(
        create_df(
            spark, schemas.RECORD_SCHEMA, records(change("c", after=customer(1)))
        ),
        CUSTOMERS,
        serving_tables.customers,
    )
    return serving_tables


def get_non_passing_outcomes(build_result):
    outcomes = dict(collect_sorted_rows(build_result.results, "node", "outcome"))
    assert len(outcomes) == 23
    return {node: outcome for node, outcome in outcomes.items() if outcome != "pass"}


def test_scan_appends_results_and_fails_if_any_check_fails(serving, warehouse):
    results_table = tables.scan_results(warehouse)
    assert scan_serving_tables(serving.read(), at(60), results_table).passed
    stale_scan = scan_serving_tables(serving.read(), at(900), results_table)
    assert not stale_scan.passed
    assert (stale_scan.results.count(), results_table.read().count()) == (16, 32)


def test_clean_build_passes_and_can_be_rerun(spark, serving, warehouse):
    build_result = build_and_test(serving, warehouse, at(60))
    assert build_result.passed and not get_non_passing_outcomes(build_result)
    assert spark.table("analytics.stg_orders").columns == [
        "order_id",
        "customer_id",
        "order_status",
        "amount",
    ]
    mart_rows = collect_sorted_rows(spark.table("marts.dim_customer_orders"))

    build_result = build_and_test(serving, warehouse, at(3600))
    assert not build_result.passed and get_non_passing_outcomes(build_result) == {
        "quality_scan": "fail"
    }
    assert collect_sorted_rows(spark.table("marts.dim_customer_orders")) == mart_rows


def test_failed_data_test_leaves_downstream_marts_unchanged(spark, serving, warehouse):
    build_and_test(serving, warehouse, at(60))
    unknown_producer_df = create_df(
        spark,
        schemas.RECORD_SCHEMA,
        [make_kafka_record(5, make_event(2, producer="stranger"))],
    )
    serving.events.upsert(to_serving_rows(accepted_events(unknown_producer_df)))
    build_result = build_and_test(serving, warehouse, at(60))
    skipped_nodes = [
        "fct_event_hourly",
        "fct_event_hourly.event_hour.not_null",
        "fct_event_hourly.event_count.not_null",
    ]
    expected = {
        "stg_events.producer.accepted_values": "fail",
        **dict.fromkeys([*skipped_nodes, "quality_scan"], "skip"),
    }
    assert (
        not build_result.passed and get_non_passing_outcomes(build_result) == expected
    )
    assert (
        spark.table("analytics.stg_events").count(),
        spark.table("marts.fct_event_hourly").count(),
    ) == (2, 1)


def test_failed_source_test_skips_all_downstream_nodes(spark, serving, warehouse):
    serving.orders.upsert(
        serving.orders.read().selectExpr(
            "NULL AS id", "customer_id", "status", "amount"
        )
    )
    non_passing = get_non_passing_outcomes(build_and_test(serving, warehouse, at(60)))
    assert non_passing.pop("orders_current.id.not_null") == "fail"
    assert {node.partition(".")[0] for node in non_passing} == {
        "stg_orders",
        "dim_customer_orders",
        "quality_scan",
    }
    assert not tables.dim_customer_orders(warehouse).exists()


@pytest.mark.parametrize(
    ("first_counts", "second_counts", "passed", "pauses"),
    [
        ([110], [90], True, 0),
        ([111, 100], [100, 100], True, 1),
        ([111, 100, 89], [100, 89, 100], False, 2),
    ],
)
def test_all_tables_must_reconcile_in_same_attempt(
    spark, monkeypatch, first_counts, second_counts, passed, pauses
):
    def make_reader_pair(target_counts):
        counts_iter = iter(target_counts)
        return lambda: spark.range(100), lambda: spark.range(next(counts_iter))

    sleep_calls = []
    monkeypatch.setattr(reconciliation, "sleep", sleep_calls.append)
    reader_pairs = {
        "first": make_reader_pair(first_counts),
        "second": make_reader_pair(second_counts),
    }
    result = reconciliation.reconcile_counts(reader_pairs, attempts=3, pause_seconds=7)
    assert (result.passed, sleep_calls) == (passed, [7] * pauses)
    assert collect_sorted_rows(result.results, "all_ok") == [(passed,)] * 2


def test_repair_from_snapshot_is_idempotent(spark, warehouse, data_dir):
    table = tables.customers_current(warehouse)
    source_df = read_dataset(spark, data_dir, "source_customers")
    apply_changes(read_dataset(spark, data_dir, "customer_records"), CUSTOMERS, table)
    assert not repair_from_snapshot(source_df, table).isEmpty()
    assert_same_rows(spark.table(table.name), source_df.select(*table.columns))
    assert repair_from_snapshot(source_df, table).isEmpty()
