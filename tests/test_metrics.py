"""Test monitoring time series against hand-computed results."""

import pytest

from millrace import schemas, tables
from millrace.metrics import availability, rollup, throughput
from tests.support import at, create_df, collect_sorted_rows, naive_timestamp


def create_metric_samples_df(spark, metric, *points, until=1000):
    labels = {"job": "broker", "topic": "t"}
    rows = [(metric, labels, at(seconds), value) for seconds, value in points]
    return create_df(
        spark,
        schemas.DATASET_SCHEMAS["metric_samples"],
        [*rows, ("other", {}, at(until), None)],
    )


def test_sample_becomes_stale_at_five_minutes(spark):
    steps = collect_sorted_rows(
        availability.availability(create_metric_samples_df(spark, "up", (-150, 1))),
        "step_at",
    )
    assert sorted(steps) == [
        (naive_timestamp(seconds),) for seconds in range(-150, 150, 15)
    ]


def test_steps_end_at_latest_sample_across_all_series(spark):
    counts_df = availability.healthy_counts(
        create_metric_samples_df(spark, "up", (0, 1), (16, 0), (16, 0.5), until=44)
    )
    assert sorted(collect_sorted_rows(counts_df)) == [
        (naive_timestamp(0), 1, 1, False),
        (naive_timestamp(15), 1, 1, False),
        (naive_timestamp(30), 0.5, 1, True),
    ]


def test_gap_in_samples_does_not_end_outage(spark):
    outages_df = availability.outages(
        create_metric_samples_df(
            spark, "up", (0, 0), (9000, 0), (9000.5, 1), (9001, 1), (9002, 0)
        )
    )
    assert sorted(
        collect_sorted_rows(
            outages_df, "started_at", "last_down_at", "down_samples", "duration_seconds"
        )
    ) == [
        (naive_timestamp(0), naive_timestamp(9000), 2, 9000.5),
        (naive_timestamp(9002), naive_timestamp(9002), 1, None),
    ]


@pytest.mark.parametrize(
    ("points", "rate"),
    [
        ([(seconds, 5000 + 2 * seconds) for seconds in range(-400, 1, 15)], 2),
        ([(-290, 1000), (-150, 1100), (-10, 40)], 140 * 300 / 280 / 300),
        ([(-30, 1000), (-15, 1015), (0, 1030)], 30 * 37.5 / 30 / 300),
        ([(-30, 1), (-15, 16), (0, 31)], 31 / 300),
        ([(-300, 1), (0, 2)], None),
    ],
    ids=["steady", "reset", "starts late", "never back past zero", "edge is excluded"],
)
def test_record_rate_at_single_step(spark, points, rate):
    rates_df = throughput.record_rates(
        create_metric_samples_df(spark, throughput.LOG_END_OFFSET_METRIC, *points)
    )
    assert dict(collect_sorted_rows(rates_df, "step_at", "records_per_second")).get(
        naive_timestamp(0)
    ) == pytest.approx(rate)


def test_rollup_is_retained_after_raw_samples_expire(spark, warehouse):
    table = tables.metric_hourly(warehouse)
    points = [(-86_400, 1), (0, 1), (10, 1), (3600, 1), (3610, 1)]
    for retained_points in (points[:4], points[2:]):
        rollup.upsert_rollup(
            create_metric_samples_df(spark, "up", *retained_points), table
        )
    assert collect_sorted_rows(table.read(), "sample_hour", "sample_count") == [
        (naive_timestamp(-86_400), 1),
        (naive_timestamp(0), 2),
        (naive_timestamp(3600), 2),
    ]
