"""Streaming jobs produce the batch result regardless of micro-batch boundaries or where a run is interrupted."""

import itertools
import random
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace import schemas, tables
from millrace.cdc.decode import CUSTOMERS, ORDERS
from millrace.events.serving import with_payload_json
from millrace.marts.customers import LiveCustomerOrders
from millrace.marts.events import LiveEventHourly
from millrace.plain_sql import plain_sql
from millrace.sources.datasets import read_dataset, stream_dataset
from millrace.sources.topics import stream_record_files
from millrace.storage import keyed
from millrace.storage.dated import DatePartitionedTable
from millrace.storage.lease import AlreadyRunningError
from millrace.storage.warehouse import Table
from millrace.streaming import activity, checkouts, ingest, marts
from millrace.streaming.runner import finish
from tests import support
from tests.support import (
    assert_same_rows,
    change,
    customer,
    make_event,
    order,
    make_kafka_record,
    collect_sorted_rows,
    run_sql,
    naive_timestamp,
)


@dataclass
class JobSpec:
    """A job's start function and its output readers, keyed by the reference SQL each output must match."""

    start: Callable[[], StreamingQuery]
    outputs: dict[str, Callable[[], DataFrame]]

    def result(self) -> DataFrame:
        return next(iter(self.outputs.values()))()


class StreamingHarness:
    """Runs streaming jobs against a warehouse, reading from input directories that tests populate incrementally."""

    def __init__(self, warehouse, folder, data_dir):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.folder = folder
        self.data_dir = data_dir
        self.progress = warehouse.progress("job")
        self._files = itertools.count()
        for name in ("event_records", "order_records", "customer_records"):
            (folder / name).mkdir()

    def new_file(self, name):
        return self.folder / name / f"{next(self._files)}.parquet"

    def feed(self, job, **datasets):
        for name, rows in datasets.items():
            support.write_rows(self.new_file(name), schemas.RECORD_SCHEMA, rows)
        finish(job.start())

    def _job(self, start, inputs, targets, outputs):
        def read_streams():
            return [
                stream_record_files(
                    self.spark, str(self.folder / name), files_per_batch=1
                )
                for name in inputs
            ]

        return JobSpec(lambda: start(*read_streams(), *targets, self.progress), outputs)

    def _event_job(self, start, targets, outputs):
        return self._job(start, ["event_records"], targets, outputs)

    def events(self):
        serving = tables.events_realtime(self.warehouse)
        history = tables.event_history(self.warehouse)
        outputs = {
            plain_sql("serving_table_rows"): serving.read,
            plain_sql("events_ingest_restart"): lambda: with_payload_json(
                history.read()
            ),
        }
        return self._event_job(ingest.start_event_ingest, [serving, history], outputs)

    def strict_events(self):
        valid = tables.valid_events(self.warehouse)
        quarantine = tables.quarantine(self.warehouse)
        outputs = {
            plain_sql("event_quarantine_stream"): quarantine.read,
            plain_sql("valid_events"): lambda: with_payload_json(valid.read()),
        }
        return self._event_job(ingest.start_strict_ingest, [valid, quarantine], outputs)

    def unique_events(self):
        table = tables.unique_events(self.warehouse)
        return self._event_job(
            ingest.start_event_dedup,
            [table],
            {plain_sql("distinct_event_ids"): table.read},
        )

    def orders(self):
        table = tables.orders_current(self.warehouse)
        outputs = {plain_sql("orders_current"): table.read}
        return self._job(
            ingest.start_change_ingest, [ORDERS.records], [ORDERS, table], outputs
        )

    def event_hourly(self):
        live = LiveEventHourly.of(self.warehouse)
        return self._event_job(
            marts.start_event_hourly,
            [live],
            {plain_sql("fct_event_hourly"): live.mart.read},
        )

    def customer_orders(self):
        live = LiveCustomerOrders.of(self.warehouse)
        outputs = {plain_sql("dim_customer_orders"): live.mart.read}
        return self._job(
            marts.start_customer_orders,
            [ORDERS.records, CUSTOMERS.records],
            [live],
            outputs,
        )

    def sessions(self):
        spans = activity.activity_spans(self.warehouse)
        outputs = {
            plain_sql("stream_user_sessions"): lambda: activity.sessions(spans.read())
        }
        return self._event_job(activity.start_activity_spans, [spans], outputs)

    def error_rates(self):
        windows = activity.log_windows(self.warehouse)
        outputs = {
            plain_sql("stream_error_rate"): lambda: activity.error_rates(windows.read())
        }
        return self._event_job(activity.start_log_windows, [windows], outputs)

    def enrichment(self):
        table = checkouts.enriched_checkouts(self.warehouse)
        targets = [
            lambda: read_dataset(self.spark, self.data_dir, "source_customers"),
            table,
        ]
        outputs = {plain_sql("stream_checkout_enrichment"): table.read}
        return self._event_job(checkouts.start_checkout_enrichment, targets, outputs)

    def matching(self):
        target = checkouts.CheckoutMatches.of(self.warehouse)
        outputs = {plain_sql("stream_checkout_order_match"): target.matches.read}
        return self._job(
            checkouts.start_checkout_matching,
            ["event_records", ORDERS.records],
            [target],
            outputs,
        )


@pytest.fixture
def rig(warehouse, tmp_path, data_dir):
    return StreamingHarness(warehouse, tmp_path, data_dir)


def inject_append_failure(patch, failing_append):
    """Make append number `failing_append` (1-based) write about half of its rows, then fail."""
    original_appends = {
        table_cls: table_cls.append for table_cls in (Table, DatePartitionedTable)
    }
    append_counter = itertools.count(1)

    def patched_append(table, df):
        append = original_appends[type(table)]
        if next(append_counter) != failing_append:
            return append(table, df)
        hashable_columns = [
            name for name, data_type in df.dtypes if not data_type.startswith("map")
        ]
        append(table, df.filter(F.hash(*hashable_columns) > 0))
        raise OSError("made-up crash")

    for table_cls in original_appends:
        patch.setattr(table_cls, "append", patched_append)


@pytest.mark.parametrize(
    ("make_job", "failing_append"),
    [
        (StreamingHarness.events, 1),
        (StreamingHarness.events, 2),
        (StreamingHarness.strict_events, 2),
        (StreamingHarness.unique_events, 1),
        (StreamingHarness.orders, 1),
        (StreamingHarness.event_hourly, 1),
        (StreamingHarness.event_hourly, 2),
        (StreamingHarness.customer_orders, 3),
        (StreamingHarness.customer_orders, 4),
        (StreamingHarness.sessions, 1),
        (StreamingHarness.error_rates, 1),
        (StreamingHarness.enrichment, 1),
        (StreamingHarness.matching, 2),
    ],
)
def test_matches_batch_result_after_out_of_order_input_and_crash(
    rig, data_dir, monkeypatch, make_job, failing_append
):
    job, batches_by_dataset = make_job(rig), {}
    for name in ("event_records", "order_records", "customer_records"):
        rows = pq.read_table(f"{data_dir}/{name}.parquet")
        shuffled_indices = random.Random(7).sample(range(len(rows)), len(rows))
        batches_by_dataset[name] = [
            rows.take(shuffled_indices[start::3]) for start in range(3)
        ]

    def write_next_batch():
        for name, batches in batches_by_dataset.items():
            pq.write_table(batches.pop(), rig.new_file(name))

    write_next_batch()
    finish(job.start())
    write_next_batch()
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        inject_append_failure(patch, failing_append)
        finish(job.start())
    write_next_batch()
    monkeypatch.setattr(keyed, "TIDY_AFTER_FILES", 0)
    monkeypatch.setattr(
        keyed, "TIDY_BASE_SHARE", 0.0 if failing_append == 1 else 1000.0
    )
    finish(job.start())

    for sql, read_output in job.outputs.items():
        expected = run_sql(data_dir, sql)
        assert_same_rows(read_output().select(*expected.column_names), expected)


@pytest.mark.parametrize(
    "make_job",
    [
        StreamingHarness.events,
        StreamingHarness.event_hourly,
        StreamingHarness.sessions,
        StreamingHarness.matching,
    ],
)
def test_jobs_handle_min_and_max_timestamps(rig, make_job):
    job = make_job(rig)
    checkout_fields = {
        "event_type": "order.checkout",
        "payload": {"customer_id": "1", "amount": "10"},
    }
    in_range = ["0001-01-01T00:00:00Z", "9999-12-31T23:59:59.999Z"]
    out_of_range = ["0001-01-01T00:00:00+05:00", "9999-12-31T23:59:59-05:00"]
    boundary_events = [
        make_event(n, occurred_at=timestamp, **checkout_fields)
        for n, timestamp in enumerate(in_range + out_of_range)
    ]
    for _ in range(2):
        rig.feed(job, event_records=support.records(*boundary_events))
        assert job.result().count() == 2


def test_restart_reads_only_new_records(rig):
    job = rig.orders()
    rig.feed(
        job,
        order_records=[
            make_kafka_record(n, change("c", after=order(n))) for n in range(5)
        ],
    )
    support.write_rows(
        rig.new_file("order_records"),
        schemas.RECORD_SCHEMA,
        [make_kafka_record(9, change("d", order(1)))],
    )
    for expected_input_rows in (1, 0):
        query = job.start()
        finish(query)
        assert (
            sum(batch.numInputRows for batch in query.recentProgress)
            == expected_input_rows
        )


def test_rejects_second_instance_of_running_job(spark, warehouse, tmp_path):
    def start(checkpoint_name):
        targets = tables.events_realtime(warehouse), tables.event_history(warehouse)
        records = stream_record_files(spark, str(tmp_path))
        return ingest.start_event_ingest(
            records, *targets, warehouse.progress(checkpoint_name), "1 second"
        )

    active_query = start("first")
    try:
        for checkpoint_name in ("first", "second"):
            with pytest.raises(AlreadyRunningError):
                start(checkpoint_name)
        assert active_query.isActive
    finally:
        active_query.stop()
    start("first").stop()


def test_micro_batch_writes_one_history_file_per_date(spark, warehouse, data_dir):
    targets = tables.events_realtime(warehouse), tables.event_history(warehouse)
    records = stream_dataset(spark, data_dir, "event_records").repartition(16)
    finish(ingest.start_event_ingest(records, *targets, warehouse.progress("events")))
    assert set(
        collect_sorted_rows(targets[1].files().groupBy("event_date").count(), "count")
    ) == {(1,)}


def test_watermark_advances_without_dropping_late_events(rig):
    job = rig.events()
    rig.feed(job, event_records=[make_kafka_record(0, make_event(1))])
    support.write_rows(
        rig.new_file("event_records"),
        schemas.RECORD_SCHEMA,
        [make_kafka_record(1, make_event(2, seconds=-9e5))],
    )
    query = job.start()
    finish(query)
    assert query.lastProgress.eventTime["watermark"] == support.iso_timestamp(-10)
    assert job.result().count() == 2


def test_hot_key_is_deduplicated_before_state_store(rig):
    job = rig.unique_events()
    support.write_rows(
        rig.new_file("event_records"),
        schemas.RECORD_SCHEMA,
        support.records(*[make_event(1)] * 500, make_event(2)),
    )
    query = job.start()
    finish(query)
    assert job.result().count() == 2
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        == 0
    )


def test_deduplication_keeps_all_columns_from_one_record(rig):
    job = rig.unique_events()
    rig.feed(job, event_records=[make_kafka_record(5, make_event(1, producer=None))])
    rig.feed(
        job,
        event_records=[
            make_kafka_record(2, make_event(1, seconds=-9e5), topic=support.PHP_TOPIC),
            make_kafka_record(6, make_event(2, -9e5)),
        ],
    )
    assert collect_sorted_rows(
        job.result(), "kafka_offset", "occurred_at", "producer"
    ) == [
        (5, naive_timestamp(), None),
        (6, naive_timestamp(-9e5), "python-generator"),
    ]


def test_redelivery_moves_event_and_removes_empty_hour(rig):
    job = rig.event_hourly()
    for offset, seconds, expected_hour in [
        (5, 0, naive_timestamp()),
        (9, -3600, naive_timestamp(-3600)),
        (7, 7200, naive_timestamp(-3600)),
        (10, 1, naive_timestamp()),
    ]:
        rig.feed(job, event_records=[make_kafka_record(offset, make_event(1, seconds))])
        assert collect_sorted_rows(job.result(), "event_hour", "event_count") == [
            (expected_hour, 1)
        ]


@pytest.mark.parametrize("listing_limit", [0, 100])
def test_customer_totals_reflect_reassigned_orders_and_reinserted_customers(
    rig, monkeypatch, listing_limit
):
    monkeypatch.setattr("millrace.operators.pruning.MAX_LISTED_VALUES", listing_limit)
    job = rig.customer_orders()

    def collect_totals():
        return collect_sorted_rows(
            job.result(), "customer_id", "order_count", "latest_order_id"
        )

    rig.feed(
        job,
        order_records=[
            make_kafka_record(0, change("c", after=order(10))),
            make_kafka_record(1, change("c", after=order(11))),
        ],
    )
    assert collect_totals() == []
    rig.feed(
        job,
        customer_records=[
            make_kafka_record(n, change("c", after=customer(n))) for n in (1, 2)
        ],
    )
    assert collect_totals() == [(1, 2, 11), (2, 0, None)]
    rig.feed(
        job,
        order_records=[
            make_kafka_record(2, change("u", after=order(11, customer_id=2)))
        ],
        customer_records=[make_kafka_record(3, change("d", customer(2)))],
    )
    assert collect_totals() == [(1, 1, 10)]
    rig.feed(
        job, customer_records=[make_kafka_record(4, change("c", after=customer(2)))]
    )
    assert collect_totals() == [(1, 1, 10), (2, 1, 11)]


def test_late_event_merges_sessions_at_exact_gap_boundary(rig):
    job = rig.sessions()
    rig.feed(
        job,
        event_records=support.records(
            make_event(1, 0), make_event(2, 3600), make_event(3, 5400.001)
        ),
    )
    assert job.result().count() == 3
    rig.feed(
        job,
        event_records=[
            make_kafka_record(7, make_event(4, 1800)),
            make_kafka_record(8, make_event(1, 0)),
        ],
    )
    assert collect_sorted_rows(
        job.result(), "started_at", "ended_at", "event_count"
    ) == [
        (naive_timestamp(), naive_timestamp(3600), 3),
        (naive_timestamp(5400.001), naive_timestamp(5400.001), 1),
    ]


def test_unmatched_checkout_is_retracted_when_order_arrives(rig):
    job = rig.matching()
    before_midnight = 12 * 3600 - 1
    checkout_event = make_event(
        1,
        before_midnight,
        event_type="order.checkout",
        payload={"customer_id": "01", "amount": "10"},
    )
    rig.feed(job, event_records=support.records(checkout_event, checkout_event))
    assert collect_sorted_rows(job.result(), "order_id", "delay_ms") == [(None, None)]
    delays = [-0.001, 0, 600, 600.001]
    inserts = [
        change("c", after=order(n), seconds=before_midnight + delay)
        for n, delay in enumerate(delays)
    ]
    rig.feed(job, order_records=support.records(*inserts))
    assert collect_sorted_rows(job.result(), "order_id", "delay_ms") == [
        (1, 0),
        (2, 600_000),
    ]
