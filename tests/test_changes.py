"""Tests for CDC processing and the marts built on it."""

import json
from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, raise_error, when

from millrace import schemas, tables
from millrace.cdc import decode, feeds, state, timeline
from millrace.cdc.decode import CHANGE_LOGS, CUSTOMERS, ORDERS
from millrace.events.codec import accepted_events
from millrace.events.serving import to_serving_rows
from millrace.marts.events import LiveEventHourly
from millrace.marts.queries import dim_customer_orders
from millrace.marts.staging import stg_events
from millrace.sources.datasets import read_dataset
from millrace.sources.topics import stream_record_files, write_topic_folders
from millrace.streaming.ingest import start_change_ingest, start_snapshot_then_log
from millrace.streaming.runner import finish
from tests.support import (
    assert_same_rows,
    change,
    customer,
    make_event,
    create_df,
    order,
    get_physical_plan,
    make_kafka_record,
    records,
    collect_sorted_rows,
    naive_timestamp,
    write_rows,
)

SECONDS_PER_DAY = 86_400


def create_changelog_df(spark, *changes):
    return create_df(spark, schemas.RECORD_SCHEMA, records(*changes))


def test_changes_apply_in_log_order_not_timestamp_order(spark):
    changelog_df = create_changelog_df(
        spark,
        change("c", after=order(1), seconds=9),
        change("u", after=order(1, status=None), seconds=1),
        change("c", after=order(2)),
        change("u", order(2), order(3, status="moved")),
        change("d", order(4)),
        change("d", order(5)),
        change("r", after=order(5, status="revived")),
        change("D", order(1)),
        change("d", after=order(1)),
        {"schema": {}, "payload": change("d", order(1))},
    )
    assert collect_sorted_rows(
        state.get_current_rows(changelog_df, ORDERS), "id", "status"
    ) == [(1, None), (3, "moved"), (5, "revived")]


def test_batch_replay_is_idempotent_and_does_not_restore_deleted_rows(spark, warehouse):
    table = tables.orders_current(warehouse)
    inserts = [change("c", after=order(1)), change("c", after=order(2))]
    state.apply_changes(
        create_changelog_df(spark, *inserts, change("d", order(1))), ORDERS, table
    )
    merged_df = state.merge_changes(create_changelog_df(spark, *inserts), ORDERS, table)
    assert collect_sorted_rows(merged_df, "id", "merge_action") == [(2, "unchanged")]


def test_version_history_skips_noop_updates_and_continues_after_reinsert(spark):
    changelog_df = create_changelog_df(
        spark,
        change("r", after=customer(1), seconds=0),
        change("u", customer(1), customer(1), seconds=1),
        change("u", customer(1), customer(1, None), seconds=5),
        change("d", customer(1), seconds=3),
        change("c", after=customer(1, None), seconds=9),
    )
    versions_df = timeline.build_version_history(
        decode.decode_mutations(changelog_df, CUSTOMERS), CUSTOMERS
    )
    assert collect_sorted_rows(
        versions_df, "version_no", "status", "valid_from", "valid_to", "is_current"
    ) == [
        (1, "active", naive_timestamp(0), naive_timestamp(5), False),
        (2, None, naive_timestamp(5), naive_timestamp(3), False),
        (3, None, naive_timestamp(9), None, True),
    ]


def test_daily_balance_prefers_higher_offset_over_later_timestamp(spark):
    changelog_df = create_changelog_df(
        spark,
        change("c", after=order(1), seconds=5 * SECONDS_PER_DAY),
        change("u", after=order(1, status="paid")),
    )
    balance_df = timeline.compute_daily_balance(
        decode.decode_mutations(changelog_df, ORDERS)
    )
    assert collect_sorted_rows(balance_df, "balance_date", "status") == [
        (date(2026, 3, 20), "paid"),
        (date(2026, 3, 25), "paid"),
    ]


def test_audit_table_appends_only_new_changes(spark, warehouse):
    audit_table = tables.change_audit(warehouse)
    changes = [change("c", after=order(1, amount=5)), change("d", order(1))]
    files = set()
    for batch_size, expected_count in [(1, 1), (2, 2), (2, 2)]:
        decoded_df = decode.decode_valid_changes(
            create_changelog_df(spark, *changes[:batch_size]), ORDERS
        )
        feeds.append_audit(feeds.to_audit_rows(decoded_df, ORDERS), audit_table)
        assert audit_table.read().count() == expected_count
        assert files <= (files := set(audit_table.read().inputFiles()))
    assert json.loads(
        audit_table.read().filter("op = 'c'").first()["after_json"]
    ) == order(1, amount="5.00")


def test_streaming_ingest_loads_snapshot_and_changelog_overrides_it(
    spark, warehouse, data_dir, tmp_path
):
    for changelog, table in zip(
        CHANGE_LOGS,
        (tables.orders_current(warehouse), tables.customers_current(warehouse)),
    ):
        source_df = read_dataset(spark, data_dir, changelog.extract)
        snapshot_dir = tmp_path / changelog.table
        write_topic_folders(
            feeds.to_snapshot_records(source_df, changelog), str(snapshot_dir)
        )
        snapshot_stream = stream_record_files(
            spark, str(snapshot_dir / f"topic={changelog.topic}")
        )
        finish(
            start_change_ingest(
                snapshot_stream, changelog, table, warehouse.progress(changelog.table)
            )
        )
        assert_same_rows(table.read(), source_df.select(*table.columns))

        partition_expr = pmod(F.hash("record_key"), lit(3))
        changes_df = read_dataset(spark, data_dir, changelog.records).withColumn(
            "kafka_partition", partition_expr
        )
        state.apply_changes(changes_df, changelog, table)
        affected_df = table.state().join(
            decode.decode_mutations(changes_df, changelog), "id", "left_semi"
        )
        assert affected_df.filter("kafka_offset < 0").isEmpty()


def test_restart_retries_interrupted_snapshot_and_skips_completed_snapshot(
    spark, warehouse, tmp_path
):
    table = tables.orders_current(warehouse)
    source_df = spark.range(4).selectExpr("id", "1 customer_id", "1 amount")
    write_rows(
        tmp_path / "0.parquet",
        schemas.RECORD_SCHEMA,
        [make_kafka_record(0, change("d", order(2)))],
    )

    def run_ingest(status_expr):
        read_source = partial(source_df.withColumn, "status", status_expr)
        changelog_stream = stream_record_files(spark, str(tmp_path))
        finish(
            start_snapshot_then_log(
                read_source,
                changelog_stream,
                ORDERS,
                table,
                warehouse.progress("orders"),
            )
        )
        return collect_sorted_rows(table.read(), "id", "status")

    with pytest.raises(Exception, match="made-up stop"):
        run_ingest(when(col("id") == 3, raise_error("made-up stop")).otherwise("first"))
    assert run_ingest(lit("second")) == [(0, "second"), (1, "second"), (3, "second")]
    write_rows(
        tmp_path / "1.parquet",
        schemas.RECORD_SCHEMA,
        [make_kafka_record(1, change("u", order(0), order(1)))],
    )
    assert run_ingest(lit("third")) == [(1, "created"), (3, "second")]


def test_customer_mart_groups_by_customer_without_shuffle(spark, data_dir):
    dim_customer_orders(spark, data_dir)
    assert "Exchange" not in get_physical_plan(
        spark.table("marts.dim_customer_orders").groupBy("customer_id").count()
    )


def test_hourly_mart_update_writes_only_changed_hours(spark, warehouse):
    def stage_events(*rows):
        return stg_events(
            to_serving_rows(
                accepted_events(create_df(spark, schemas.RECORD_SCHEMA, rows))
            )
        )

    live_hourly = LiveEventHourly.of(warehouse)
    live_hourly.rebuild(
        stage_events(
            *records(
                make_event(0, 0), make_event(1, 3600), make_event(2, SECONDS_PER_DAY)
            )
        )
    )
    for _ in range(2):
        live_hourly.add(
            stage_events(
                make_kafka_record(9, make_event(1, 7200)),
                make_kafka_record(2, make_event(2, 2 * SECONDS_PER_DAY)),
            )
        )
        assert collect_sorted_rows(live_hourly.mart.read(), "event_hour") == [
            (naive_timestamp(0),),
            (naive_timestamp(7200),),
            (naive_timestamp(SECONDS_PER_DAY),),
        ]
        written_df = live_hourly.mart.recent.read()
        assert collect_sorted_rows(written_df, "event_hour", "deleted") == [
            (naive_timestamp(3600), True),
            (naive_timestamp(7200), False),
        ]
