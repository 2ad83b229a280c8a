"""Tests for event decoding, contract validation, the history table and delivery audits."""

import itertools
import json
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import lit

from millrace import schemas, tables
from millrace.events import (
    codec,
    contract,
    delivery,
    erasure,
    flow,
    history,
    queries,
    serving,
)
from millrace.plain_sql import plain_sql
from millrace.sources.datasets import read_dataset
from tests.support import (
    PHP_TOPIC,
    assert_same_rows,
    change,
    customer,
    make_event,
    create_df,
    make_history_row,
    iso_timestamp,
    local_path,
    get_physical_plan,
    make_kafka_record,
    records,
    collect_sorted_rows,
    run_sql,
    crash_at_each_commit_step,
    make_uuid,
)

SECONDS_PER_DAY = 86_400


def compact(value) -> str:
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def test_decoding_pushes_down_topic_filter_and_prunes_columns(spark, data_dir):
    decoded_df = codec.accepted_events(
        read_dataset(spark, data_dir, "event_records"), ["producer"]
    )
    plan = spark._jvm.PythonSQLUtils.explainString(
        decoded_df._jdf.queryExecution(), "formatted"
    )
    assert "PushedFilters: [In(topic" in plan
    assert "record_key" not in plan and "payload" not in plan and "Python" not in plan


def test_event_encoding_round_trips(spark, data_dir):
    edge_case_row = make_history_row(
        -1,
        event_type='a"\\\n\x01é\U0001f600',
        producer=None,
        payload={"b": None, "": "\t"},
    )
    history_df = read_dataset(spark, data_dir, "event_history").union(
        create_df(spark, schemas.HISTORY_SCHEMA, [edge_case_row])
    )
    kafka_metadata = {
        name: lit(0) for name in ("kafka_partition", "kafka_offset", "appended_at")
    }
    decoded_df = codec.decode_events(
        codec.encode_events(history_df).withColumns(kafka_metadata)
    )
    assert_same_rows(
        *(
            serving.with_payload_json(df.select(*codec.EVENT_FIELDS))
            for df in (decoded_df, history_df)
        )
    )


def test_event_type_filter_matches_json_escaped_values(spark):
    escaped_json = json.dumps(make_event(event_type="system.log")).replace(
        "system.log", "system\\u002elog"
    )
    matched_df = codec.accepted_events_of_type(
        create_df(spark, schemas.RECORD_SCHEMA, records(escaped_json, make_event())),
        ["system.log"],
        (),
    )
    assert collect_sorted_rows(matched_df, "event_type") == [("system.log",)]


def test_validation_reports_first_violation_per_field(spark):
    # Synthetic records, most of them deliberately invalid.
    valid_json = compact(make_event())
    cases = {
        valid_json: None,
        json.dumps(
            make_event(
                event_version=1.0, payload={}, occurred_at="2024-02-29T00:00:00+05:30"
            )
        ): None,
        compact(
            make_event(
                event_type="\U0001f600" * 100, event_id="ABCDEF01" + make_uuid(1)[8:]
            )
        ): None,
        valid_json.replace('"action":"login"', '"action":5,"action":"login"'): None,
        valid_json[:-1] + ',"event_version":"1"}': "event_version:const",
        compact(
            make_event(event_version=True, producer=None)
        ): "event_version:const,producer:enum",
        compact(
            make_event(event_id=make_uuid(1) + "\n", correlation_id=5)
        ): "correlation_id:type,event_id:format",
        compact(
            make_event(event_type="", partition_key="k" * 101)
        ): "event_type:length,partition_key:length",
        compact(
            make_event(occurred_at="2026-02-29T00:00:00.000Z", ingested_at=None)
        ): "ingested_at:type,occurred_at:format",
        compact(make_event(payload={"a": None})): "payload:type",
        compact(make_event(payload="{}")): "payload:type",
        valid_json.replace(
            '"producer"', '"Producer"'
        ): "Producer:additional,producer:required",
        valid_json + "x": "$:json",
        None: "$:json",
    }
    validated_df = contract.with_reasons(
        create_df(spark, schemas.RECORD_SCHEMA, records(*cases))
    )
    assert dict(collect_sorted_rows(validated_df, "record_value", "reasons")) == cases


def test_fast_path_never_accepts_invalid_records(spark):
    # A synthetic record, deliberately corrupted at every character position.
    valid_json = compact(make_event(payload={"a": "x\ny", "b": ""}))
    corruptions = itertools.product(range(len(valid_json)), '9"\\\t,}x', (0, 1))
    texts = [
        valid_json[:position] + char + valid_json[position + skip :]
        for position, char, skip in corruptions
    ]
    month_day_pairs = itertools.product(range(14), (0, 28, 29, 30, 31, 32))
    texts += [
        valid_json.replace("03-20", f"{month:02d}-{day:02d}")
        for month, day in month_day_pairs
    ]
    accepted_df = contract.with_reasons(
        contract.filter_fast_path_valid(
            create_df(spark, schemas.RECORD_SCHEMA, records(valid_json, *texts))
        )
    )
    reason_counts = Counter(
        reason for reason, in collect_sorted_rows(accepted_df, "reasons")
    )
    assert list(reason_counts) == [None] and reason_counts[None] > 100


def test_merge_events_is_idempotent(spark, warehouse):
    table = tables.events_realtime(warehouse)
    serving.rebuild_serving(
        create_df(
            spark, schemas.HISTORY_SCHEMA, [make_history_row(n) for n in (1, 2, 3)]
        ),
        table,
    )
    batch = [
        make_kafka_record(1, make_event(1, producer="same position")),
        make_kafka_record(
            9, make_event(2, producer=None, occurred_at=iso_timestamp(-SECONDS_PER_DAY))
        ),
    ]
    batch += [
        make_kafka_record(10, make_event(3, producer="lesser topic"), topic=PHP_TOPIC),
        make_kafka_record(11, make_event(4)),
    ]

    def merge_batch():
        merged_df = serving.merge_events(
            create_df(spark, schemas.RECORD_SCHEMA, batch), table
        )
        return [
            row[1:]
            for row in collect_sorted_rows(
                merged_df, "event_id", "merge_action", "producer"
            )
        ]

    default_producer = "python-generator"
    assert merge_batch() == [
        ("kept", default_producer),
        ("updated", None),
        ("kept", default_producer),
        ("inserted", default_producer),
    ]
    assert merge_batch() == [
        ("kept", default_producer),
        ("kept", None),
        ("kept", default_producer),
        ("kept", default_producer),
    ]


@pytest.fixture
def small_history(spark, warehouse):
    """Return a history table with three date partitions of three files each and every row duplicated."""
    table = tables.event_history(warehouse)
    for batch_id in range(3):
        rows = [
            make_history_row(batch_id * 100 + n, seconds=n % 3 * SECONDS_PER_DAY)
            for n in range(30)
        ]
        history.append_history(
            create_df(spark, schemas.HISTORY_SCHEMA, rows * 2).coalesce(1), table
        )
    return table


def test_read_date_range_prunes_partitions(small_history):
    filtered_df = history.read_date_range(
        small_history, date(2026, 3, 21), date(2026, 3, 21)
    )
    assert filtered_df.count() == 60
    assert all("event_date=2026-03-21" in file for file in filtered_df.inputFiles())
    assert history.read_date_range(
        small_history, date(2020, 1, 1), date(2020, 1, 9)
    ).isEmpty()


def test_backfill_adds_each_missing_offset_once(spark, small_history):
    replayed_df = create_df(
        spark,
        schemas.RECORD_SCHEMA,
        [
            make_kafka_record(0, make_event(0)),
            *[make_kafka_record(999, make_event(0))] * 2,
            make_kafka_record(1000, "{"),
        ],
    )
    initial_files = set(small_history.read().inputFiles())
    assert collect_sorted_rows(history.backfill_history(replayed_df, small_history))[
        0
    ] == (date(2026, 3, 20), 60, 1, 61)
    files_after_first_run = set(small_history.read().inputFiles())
    assert all(
        "event_date=2026-03-20" in file
        for file in files_after_first_run ^ initial_files
    )
    assert (
        collect_sorted_rows(
            history.backfill_history(replayed_df, small_history), "rows_added"
        )
        == [(0,)] * 3
    )
    assert set(small_history.read().inputFiles()) == files_after_first_run


def test_compaction_preserves_rows_and_writes_one_file_per_partition(spark, data_dir):
    result = queries.history_compaction(spark, data_dir).toArrow()
    contents = result.drop_columns(["file_count", "total_bytes"])
    assert_same_rows(contents, run_sql(data_dir, plain_sql("history_date_contents")))
    assert all(
        file_count == 1 and total_bytes > 0
        for file_count, total_bytes in collect_sorted_rows(
            result, "file_count", "total_bytes"
        )
    )


def test_compaction_splits_large_partitions_and_skips_dates_after_cutoff(small_history):
    expected_rows = collect_sorted_rows(small_history.read())
    half_partition_bytes = (
        history.get_partition_file_stats(small_history).first()["total_bytes"] // 2
    )
    assert (
        len(
            history.compact_history(
                small_history, date(2026, 3, 21), half_partition_bytes
            )
        )
        == 2
    )
    assert [
        file_count
        for _, file_count, _ in collect_sorted_rows(
            history.get_partition_file_stats(small_history)
        )
    ] == [2, 2, 3]
    assert len(history.compact_history(small_history)) == 3
    assert history.compact_history(small_history) == []
    assert collect_sorted_rows(small_history.read()) == expected_rows


def test_crash_during_compaction_does_not_lose_or_duplicate_rows(
    spark, small_history, monkeypatch
):
    pre_compaction_df = small_history.read()
    expected_rows = collect_sorted_rows(pre_compaction_df)

    def assert_rows_unchanged():
        assert (
            collect_sorted_rows(spark.sql("SELECT * FROM bronze.events"))
            == collect_sorted_rows(small_history.read())
            == expected_rows
        )

    assert (
        crash_at_each_commit_step(
            monkeypatch,
            lambda: history.compact_history(small_history),
            assert_rows_unchanged,
        )
        > 3
    )
    assert small_history.files().count() == 3
    assert collect_sorted_rows(pre_compaction_df.select("*")) == expected_rows
    assert len(small_history.warehouse.superseded_folders()) == 9


def test_compaction_handles_calendar_boundary_dates(spark, warehouse):
    table = tables.event_history(warehouse)
    dates = [date.min, date(1582, 10, 10), date.max]
    for offset in range(2):
        history.append_history(
            create_df(
                spark,
                schemas.HISTORY_SCHEMA,
                [make_history_row(offset, event_date=d) for d in dates],
            ),
            table,
        )
    assert history.compact_history(table) == dates
    assert (table.read().count(), table.files().count()) == (6, 3)


def test_compaction_preserves_concurrent_appends(
    spark, warehouse, small_history, monkeypatch
):
    original_drafted = small_history._drafted

    def draft_with_concurrent_append(df):
        history.append_history(
            create_df(spark, schemas.HISTORY_SCHEMA, [make_history_row(999)]),
            tables.event_history(warehouse),
        )
        return original_drafted(df)

    monkeypatch.setattr(small_history, "_drafted", draft_with_concurrent_append)
    history.compact_history(small_history)
    assert (spark.table("bronze.events").count(), small_history.files().count()) == (
        181,
        4,
    )


def test_erasure_rewrites_only_partitions_containing_deleted_customers(
    spark, small_history
):
    changes = [
        change("d", customer(1)),
        change("d", customer(7)),
        change("c", after=customer(7)),
    ]
    changes += [change("u", customer(2), customer(3))]
    erased_cases = [
        {"partition_key": "1"},
        {"payload": {"user_id": "1"}},
        {"payload": {"customer_id": "1"}},
    ]
    retained_cases = [
        {"partition_key": "01"},
        {"partition_key": "2"},
        {"partition_key": None, "payload": None},
    ]
    rows = [
        make_history_row(1000 + n, **fields)
        for n, fields in enumerate(erased_cases + retained_cases)
    ]
    rows.append(make_history_row(2000, seconds=9 * SECONDS_PER_DAY, partition_key="1"))
    history.append_history(
        create_df(spark, schemas.HISTORY_SCHEMA, rows), small_history
    )

    deleted_customers_df = erasure.find_deleted_customers(
        create_df(spark, schemas.RECORD_SCHEMA, records(*changes))
    )
    assert erasure.erase_customers(small_history, deleted_customers_df) == {
        date(2026, 3, 20): 3,
        date(2026, 3, 29): 1,
    }
    assert erasure.erase_customers(small_history, deleted_customers_df) == {}
    superseded_folders = set(
        map(local_path, small_history.warehouse.superseded_folders())
    )
    assert {folder.parent.name for folder in superseded_folders} == {
        "event_date=2026-03-20",
        "event_date=2026-03-29",
    }
    all_files = local_path(small_history.folder).rglob("*.parquet")
    active_files = [
        str(file) for file in all_files if file.parent not in superseded_folders
    ]
    assert (
        spark.read.parquet(*active_files).count() == small_history.read().count() == 183
    )


def test_reconciliation_fails_when_record_is_missing_from_either_table(
    spark, warehouse
):
    records_df = create_df(
        spark,
        schemas.RECORD_SCHEMA,
        records(
            make_event(1),
            make_event(1),
            make_event(2),
            "{",
            make_event(3, occurred_at=None),
        ),
    )
    serving_table = tables.events_realtime(warehouse)
    history_table = tables.event_history(warehouse)
    serving.upsert_events(records_df.filter("kafka_offset < 2"), serving_table)
    history_table.create_if_missing()
    history.backfill_history(records_df.filter("kafka_offset > 0"), history_table)

    def reconcile():
        report = flow.reconcile_records(records_df, serving_table, history_table)
        return report.passed, collect_sorted_rows(report.results)[0][2:]

    assert reconcile() == (False, (5, 0, 0, 1, 1, 1, 1, 2, 2))
    serving.upsert_events(records_df, serving_table)
    history.backfill_history(records_df, history_table)
    assert reconcile() == (True, (5, 0, 0, 1, 1, 1, 2, 3, 0))


def test_approximate_hot_keys_match_exact_counts_on_sample_data(spark, data_dir):
    reported_counts = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            queries.approx_hot_partition_keys(spark, data_dir)
        )
    }
    for topic, key, key_row_count, topic_row_count in collect_sorted_rows(
        run_sql(data_dir, plain_sql("exact_key_counts"))
    ):
        if (topic, key) in reported_counts:
            assert (
                reported_counts.pop((topic, key)) == (key_row_count, topic_row_count)
                and key_row_count >= 0.005 * topic_row_count
            )
        else:
            assert key_row_count < 0.01 * topic_row_count
    assert not reported_counts


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = """CASE WHEN id % 3 = 0 THEN 'third' WHEN id % 150 = 1 OR id % 300 = 2 THEN ''
                  WHEN id % 210 = 5 THEN 'warm' ELSE string(id) END"""
    records_df = spark.range(300_000).selectExpr(
        "'topic' AS topic", f"{key_expr} AS record_key"
    )
    hot_keys_df = delivery.find_hot_keys(records_df)
    estimates = dict(collect_sorted_rows(hot_keys_df, "record_key", "estimated_rows"))
    assert estimates == pytest.approx({"third": 100_000, "": 3_000}, abs=300)
    assert "hashpartitioning(record_key" not in get_physical_plan(hot_keys_df)
