"""Test that the cost of a live mart update scales with batch size rather than table size."""

import pytest
from pyspark.sql.functions import date_format, expr, lit

from millrace import schemas
from millrace.marts.customers import LiveCustomerOrders
from millrace.marts.events import LiveEventHourly
from millrace.marts.staging import stg_events
from millrace.session import temporary_settings
from millrace.sources.topics import stream_record_files
from millrace.storage.keyed import KeyedTable
from millrace.storage.warehouse import Warehouse
from millrace.streaming.marts import start_event_hourly
from millrace.streaming.runner import finish
from tests.support import (
    assert_same_rows,
    make_event,
    create_df,
    records,
    collect_sorted_rows,
    count_scanned_rows,
    get_stage_metrics,
    naive_timestamp,
    write_rows,
)

ROWS = 400_000
DELIVERY_SCHEMA = "event_id string, kafka_offset bigint, occurred_at timestamp_ntz, ingested_at timestamp_ntz, producer string"


def create_staged_events_df(spark, rows):
    constant_columns = (
        "string(NULL) AS event_type",
        "'t' AS source_topic",
        "0 AS kafka_partition",
    )
    return stg_events(
        create_df(spark, DELIVERY_SCHEMA, rows).selectExpr("*", *constant_columns)
    )


@pytest.fixture
def wide_warehouse(spark, warehouse):
    """Yield a warehouse that simulates large tables with many buckets and many Parquet pages per bucket."""
    with temporary_settings(spark, {"parquet.page.row.count.limit": "200"}):
        yield Warehouse(spark, str(warehouse.root), buckets=64, disposable=True)


def test_redelivery_reads_and_writes_small_fraction_of_hourly_mart(
    spark, wide_warehouse
):
    def create_events_df(start, end):
        return spark.range(start, end).selectExpr(
            "string(id) AS event_id",
            "TIMESTAMP_NTZ '2026-03-01' + make_dt_interval(0, 0, 0, id) AS occurred_at",
            "occurred_at AS ingested_at",
            *(
                "'p' AS producer",
                "string(NULL) AS event_type",
                "id % 2 AS producer_latency_ms",
            ),
            *("'t' AS source_topic", "0 AS kafka_partition", "id AS kafka_offset"),
        )

    live_mart = LiveEventHourly.of(wide_warehouse)
    live_mart.rebuild(create_events_df(0, ROWS))
    overrides = {
        "occurred_at": expr("occurred_at + INTERVAL 1 HOUR"),
        "kafka_offset": lit(ROWS).cast("long"),
    }
    assert (
        count_scanned_rows(
            spark,
            lambda: live_mart.add(create_events_df(3599, 3600).withColumns(overrides)),
        )
        < ROWS / 5
    )
    written_df = live_mart.mart.recent.read().select(
        "event_count", date_format("last_ingested_at", "mm:ss")
    )
    assert collect_sorted_rows(written_df) == [(3599, "59:58"), (3601, "59:59")]
    assert live_mart.hours.members.recent.read().count() == 1


def test_new_order_for_hot_customer_avoids_scanning_full_order_history(
    spark, wide_warehouse
):
    def create_orders_df(start, end):
        return spark.range(start, end).selectExpr(
            *(
                "id",
                "if(id % 3 = 0, 7, id % 5000) AS customer_id",
                "'paid' AS status",
                "decimal(2) AS amount",
            ),
            *("0 AS kafka_partition", "id AS kafka_offset"),
        )

    live_mart = LiveCustomerOrders.of(wide_warehouse)
    customers_df = (
        create_orders_df(0, 5000)
        .selectExpr("*", "'' AS email", "'' AS full_name")
        .drop("customer_id")
    )
    live_mart.apply(create_orders_df(0, ROWS), customers_df)
    (order_count,) = collect_sorted_rows(
        live_mart.mart.read().filter("customer_id = 7"), "order_count"
    )[0]
    assert (
        count_scanned_rows(
            spark,
            lambda: live_mart.apply(
                create_orders_df(ROWS + 2, ROWS + 3), customers_df.limit(0)
            ),
        )
        < ROWS / 20
    )
    written_rows = collect_sorted_rows(
        live_mart.mart.recent.read(),
        "customer_id",
        "order_count",
        "lifetime_value",
        "latest_order_id",
    )
    assert written_rows == [(7, order_count + 1, 2 * order_count + 2, ROWS + 2)]


def test_batch_is_compared_with_stored_events_once_when_latest_event_changes_group(
    spark, warehouse
):
    stored_rows = [
        (str(n), n, naive_timestamp(n), naive_timestamp(n), "p") for n in range(3000)
    ]
    live_mart = LiveEventHourly.of(warehouse)
    live_mart.rebuild(create_staged_events_df(spark, stored_rows))
    replay_df = create_staged_events_df(
        spark,
        [
            *stored_rows,
            ("2999", 3000, naive_timestamp(3600), naive_timestamp(3600), "p"),
        ],
    )
    # Expect two scans: one to find the replaced events and one to find the hour's new latest event.
    assert count_scanned_rows(spark, lambda: live_mart.add(replay_df)) < 2.5 * len(
        stored_rows
    )
    assert collect_sorted_rows(
        live_mart.mart.read(), "event_count", "last_ingested_at"
    ) == [(1, naive_timestamp(3600)), (2999, naive_timestamp(2998))]


@pytest.mark.parametrize("listing_limit", [0, 100])
def test_hourly_mart_handles_nulls_duplicates_and_empty_batches(
    spark, warehouse, monkeypatch, listing_limit
):
    monkeypatch.setattr("millrace.operators.pruning.MAX_LISTED_VALUES", listing_limit)
    live_mart = LiveEventHourly.of(warehouse)

    def add_and_read_mart(*rows):
        live_mart.add(create_staged_events_df(spark, rows))
        return live_mart.mart.read().drop("event_type")

    assert_same_rows(add_and_read_mart(), [])
    first_batch = [
        ("a", 0, naive_timestamp(), naive_timestamp(1), None),
        ("b", 1, naive_timestamp(), naive_timestamp(3), None),
        ("", None, naive_timestamp(), None, ""),
    ]
    expected = [
        (naive_timestamp(), None, 2, 2000.0, naive_timestamp(3)),
        (naive_timestamp(), "", 1, None, None),
    ]
    assert_same_rows(
        add_and_read_mart(
            *first_batch,
            *first_batch,
            (None, 2, naive_timestamp(), naive_timestamp(9), None),
        ),
        expected,
    )
    second_batch = [
        ("b", 5, naive_timestamp(3600), None, None),
        ("b", 4, naive_timestamp(), naive_timestamp(9), None),
        ("", 3, naive_timestamp(), None, None),
    ]
    expected = [
        (naive_timestamp(), None, 2, 1000.0, naive_timestamp(1)),
        (naive_timestamp(3600), None, 1, None, None),
    ]
    for batch in (second_batch, first_batch + second_batch, []):
        assert_same_rows(add_and_read_mart(*batch), expected)


def test_hourly_stream_reads_and_shuffles_each_record_once(spark, warehouse, tmp_path):
    num_records = 3000
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    live_mart = LiveEventHourly.of(
        Warehouse(spark, str(warehouse.root), buckets=num_partitions, disposable=True)
    )
    write_rows(
        tmp_path / "0.parquet",
        schemas.RECORD_SCHEMA,
        records(*(make_event(n, n) for n in range(num_records))),
    )
    query = start_event_hourly(
        stream_record_files(spark, str(tmp_path)),
        live_mart,
        warehouse.progress("hourly"),
    )
    finish(query)
    stages = get_stage_metrics(spark, str(query.runId))
    assert (
        num_records <= sum(stage.inputRecords() for stage in stages) < 1.1 * num_records
    )
    assert (
        num_records
        <= sum(stage.shuffleWriteRecords() for stage in stages)
        < 1.1 * num_records
    )
    assert collect_sorted_rows(live_mart.mart.read(), "event_count") == [(num_records,)]


def test_persisted_batch_is_recovered_without_redelivery(spark, warehouse, monkeypatch):
    def simulate_crash(*_, **__):
        raise InterruptedError("made-up stop")

    live_mart = LiveEventHourly.of(warehouse)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", simulate_crash)
        live_mart.add(
            create_staged_events_df(
                spark,
                [
                    ("a", 0, naive_timestamp(), naive_timestamp(1), None),
                    ("b", None, naive_timestamp(), None, None),
                ]
                * 2,
            )
        )
    live_mart.add(
        create_staged_events_df(spark, [("a", 1, naive_timestamp(3600), None, None)])
    )
    assert collect_sorted_rows(
        live_mart.hours.members.read(), "event_id", "kafka_offset"
    ) == [("a", 1), ("b", None)]
    mart_rows = collect_sorted_rows(
        live_mart.mart.read(), "event_hour", "event_count", "last_ingested_at"
    )
    assert mart_rows == [(naive_timestamp(), 1, None), (naive_timestamp(3600), 1, None)]
