"""End-to-end tests of warehouse operations through the CLI."""

import json
from functools import partial

import pytest

from millrace import cli, schemas
from millrace.storage.warehouse import Warehouse
from tests.support import (
    at,
    change,
    customer,
    make_event,
    create_df,
    order,
    records,
    write_rows,
)


@pytest.fixture
def millrace(spark, tmp_path, capsys, monkeypatch):
    """Provide a CLI runner that uses the test's warehouse, checks the exit status and returns the output."""
    # Other tests share the session catalog and must be able to reuse the same table names.
    monkeypatch.setattr(cli, "Warehouse", partial(Warehouse, disposable=True))

    def run_cli(*args, status=0):
        warehouse_args = (
            []
            if args[0] in ("run", "snapshot")
            else ["--warehouse", tmp_path / "warehouse"]
        )
        assert cli.main([str(arg) for arg in (*args, *warehouse_args)]) == status
        return "".join(capsys.readouterr())

    return run_cli


def test_ingest_build_query_and_maintain(spark, millrace, tmp_path, data_dir):
    inputs = {
        "events": make_event(1),
        "orders": change("c", after=order(1)),
        "customers": change("c", after=customer(1)),
    }
    for name, value in inputs.items():
        write_rows(tmp_path / name / "0.parquet", schemas.RECORD_SCHEMA, records(value))
    assert "has not been written" in millrace("build", status=2)

    millrace("ingest-events", "--records", tmp_path / "events")
    millrace("ingest-strictly", "--records", tmp_path / "events")
    for table in ("orders", "customers"):
        millrace("ingest-changes", table, "--records", tmp_path / table)
    millrace("build", "--at", at(60).isoformat())
    assert "freshness" in millrace("scan", status=1)
    assert "c1@example.test" in millrace(
        "sql", "select email from marts.dim_customer_orders where order_count = 1"
    )
    assert "not_select" in millrace("sql", "drop table events_realtime", status=2)

    extract_paths = {
        table: f"{data_dir}/source_{table}.parquet" for table in ("orders", "customers")
    }
    reconcile_args = (
        "reconcile",
        "--orders",
        extract_paths["orders"],
        "--customers",
        extract_paths["customers"],
        "--attempts",
        1,
    )
    millrace(*reconcile_args, status=1)
    millrace("repair", "orders", "--source", extract_paths["orders"])
    millrace(
        "snapshot",
        "customers",
        "--source",
        extract_paths["customers"],
        "--out",
        tmp_path / "snapshot",
    )
    assert list((tmp_path / "snapshot").glob("*/*.parquet"))
    millrace(
        "ingest-changes",
        "customers",
        "--records",
        tmp_path / "customers",
        "--source",
        extract_paths["customers"],
    )
    millrace(*reconcile_args)

    write_rows(
        tmp_path / "events" / "1.parquet",
        schemas.RECORD_SCHEMA,
        records(make_event(1), make_event(2)),
    )
    millrace("reconcile-events", "--records", tmp_path / "events", status=1)
    millrace("backfill", "--records", tmp_path / "events")
    assert "Compacted 1 dates" in millrace("compact")
    millrace("rebuild-events")
    millrace("reconcile-events", "--records", tmp_path / "events")
    assert "2 rows from" in millrace(
        "sql", "select event_id from stg_events", "--out", tmp_path / "ids"
    )
    assert spark.read.parquet(str(tmp_path / "ids")).count() == 2
    millrace(
        "republish",
        "--first",
        "2026-03-20",
        "--last",
        "2026-03-20",
        "--records",
        tmp_path / "again",
    )
    assert (tmp_path / "again" / "topic=app.python.events.v1").is_dir()
    assert "events_realtime_base/v00000002" in millrace("superseded")
    write_rows(
        tmp_path / "deletes" / "0.parquet",
        schemas.RECORD_SCHEMA,
        records(change("d", customer(7))),
    )
    assert "Removed 2 rows from 2026-03-20" in millrace(
        "erase", "--records", tmp_path / "deletes"
    )


def test_loads_connection_options_from_file(spark, millrace, tmp_path, monkeypatch):
    # The JDBC URL and credentials are dummy values.
    (tmp_path / "sources.toml").write_text(
        '[orders]\nuser = "reader"\npassword = "made-up"'
    )
    calls = []

    def fake_read_source_table(_, url, table, ddl, **options):
        calls.append((url, table, options))
        return create_df(spark, ddl, [])

    monkeypatch.setattr(cli, "read_source_table", fake_read_source_table)
    source_args = (
        "--source",
        "jdbc:mysql://db.test/shop",
        "--source-options",
        tmp_path / "sources.toml",
    )
    millrace("snapshot", "orders", *source_args, "--out", tmp_path / "out")
    assert calls == [
        (
            "jdbc:mysql://db.test/shop",
            "orders",
            {"user": "reader", "password": "made-up"},
        )
    ]


def test_all_follow_jobs_share_one_warehouse(spark, millrace, data_root):
    data_dir = f"{data_root}/sf0.001"
    millrace(
        "ingest-changes", "customers", "--records", f"{data_dir}/customer_records.*"
    )
    tables_by_job = {
        "unique-events": "bronze.unique_events",
        "event-hourly": "marts.fct_event_hourly_live",
        "customer-orders": "marts.dim_customer_orders_live",
        "sessions": "analytics.activity_spans",
        "error-rate": "analytics.log_windows",
        "checkout-orders": "analytics.checkout_orders",
        "checkouts": "analytics.enriched_checkouts",
    }
    for job, table in tables_by_job.items():
        millrace("follow", job, "--data", data_dir)
        assert not spark.table(table).isEmpty()


def test_index_and_search_workspace(millrace, tmp_path):
    write_rows(
        tmp_path / "words.parquet",
        schemas.DATASET_SCHEMAS["word_vectors"],
        [("up", [1, 0]), ("left", [0, 1])],
    )
    model_args = ("--word-vectors", tmp_path / "words.parquet", "--dimensions", 2)
    assert "context.chunks" in millrace("search", "Up?", *model_args, status=2)

    (tmp_path / "files/docs").mkdir(parents=True)
    (tmp_path / "files/README.md").write_text("up left")
    assert "1 chunks of 1 selected files" in millrace(
        "refresh-index", "--workspace", tmp_path / "files", *model_args
    )
    (tmp_path / "files/docs/new.md").write_text("up up")
    assert "add" in millrace(
        "refresh-index", "--incremental", "--workspace", tmp_path / "files", *model_args
    )
    assert "docs/new.md" in millrace("search", "Up?", "--max-sources", 1, *model_args)


def test_ask_with_user_specified_models(millrace, tmp_path):
    model_args = (
        "--embedding-model",
        "millrace.context.embedding:load_trigram_model",
        "--dimensions",
        64,
    )
    ask_args = (
        "ask",
        "What about late events?",
        "--chat-model",
        "millrace.assistant.answers:load_quoting_model",
        *model_args,
    )
    assert "context.chunks" in millrace(*ask_args, status=2)

    (tmp_path / "files/docs").mkdir(parents=True)
    (tmp_path / "files/README.md").write_text("Billing")
    (tmp_path / "files/docs/late.md").write_text("About late events")
    millrace("refresh-index", "--workspace", tmp_path / "files", *model_args)
    answer = json.loads(millrace(*ask_args))
    assert (answer["route"], answer["source_paths"]) == (
        "direct",
        ["docs/late.md", "README.md"],
    )


def test_run_job_on_data_directory(spark, millrace, tmp_path, data_dir):
    assert "php-generator" in millrace(
        "run", "marts.events_by_producer", "--data", data_dir
    )
    millrace(
        "run",
        "metrics.target_outages",
        "--data",
        data_dir,
        "--out",
        tmp_path / "outages",
    )
    assert not spark.read.parquet(str(tmp_path / "outages")).isEmpty()
