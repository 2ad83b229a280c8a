"""Validate approximate analytics and models against exact results or held-out data."""

import math
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from millrace import schemas
from millrace.insights import cancellation, forecast, operations, queries, users
from millrace.plain_sql import plain_sql
from tests.support import at, create_df, make_history_row, collect_sorted_rows, run_sql


def test_equal_timestamps_do_not_advance_funnel(spark):
    journeys = {
        "all at once": [(0, "login"), (0, "search"), (0, "view")],
        "tries again": [
            (0, "search"),
            (1, "login"),
            (1, "search"),
            (2, "view"),
            (3, "search"),
            (60, "view"),
        ],
        "never logs in": [(0, "search")],
    }
    steps = [(user, *step) for user, journey in journeys.items() for step in journey]
    rows = [
        make_history_row(
            n, seconds=seconds, partition_key=user, payload={"action": action}
        )
        for n, (user, seconds, action) in enumerate(steps)
    ]
    assert collect_sorted_rows(
        users.compute_funnel(create_df(spark, schemas.HISTORY_SCHEMA, rows))
    )[0][1:] == (2, 1, 1, 0)


def test_approx_active_users_are_close_to_exact_counts(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    approx_rows = collect_sorted_rows(queries.approx_active_users(spark, data_dir))
    exact_rows = collect_sorted_rows(run_sql(data_dir, plain_sql("exact_active_users")))
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row[0] == exact_row[0] and approx_row[1:] == pytest.approx(
            exact_row[1:], rel=0.03
        )


def test_weekly_active_users_span_inactive_days_and_count_empty_key(spark):
    visits = [(0, ""), (0, ""), (0, None), (6, "a"), (7, "a")]
    rows = [
        make_history_row(n, seconds=day * 86_400, partition_key=user)
        for n, (day, user) in enumerate(visits)
    ]
    counts_df = users.active_users(
        users.sketch_daily_users(create_df(spark, schemas.HISTORY_SCHEMA, rows))
    )
    assert [row[1:] for row in collect_sorted_rows(counts_df)] == [
        (1, 1),
        (1, 2),
        (1, 1),
    ]


def assert_within_rank_error(estimates, sorted_values):
    for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
        low = math.floor((quantile - 0.002) * len(sorted_values))
        high = math.ceil((quantile + 0.002) * len(sorted_values))
        assert estimate in sorted_values[max(low, 1) - 1 : high]


def test_latency_percentiles_are_observed_values_within_rank_error(spark, data_dir):
    exact_rows = collect_sorted_rows(run_sql(data_dir, plain_sql("ordered_latencies")))
    latencies_by_group = {
        (day, producer): latencies for day, producer, latencies in exact_rows
    }
    for day, producer, count, *estimates in collect_sorted_rows(
        queries.approx_latency_percentiles(spark, data_dir)
    ):
        sorted_latencies = latencies_by_group.pop((day, producer))
        assert count == len(sorted_latencies)
        assert_within_rank_error(estimates, sorted_latencies)
    assert not latencies_by_group


def test_latency_percentiles_stay_within_rank_error_when_group_exceeds_sketch_size(
    spark,
):
    events_df = spark.range(0, 200_003, numPartitions=40).selectExpr(
        "0 AS event_date",
        "NULL AS producer",
        "timestamp_millis(1000) AS occurred_at",
        "timestamp_millis(id * 7919 % 200003) AS ingested_at",
    )
    assert_within_rank_error(
        operations.estimate_latency_percentiles(events_df).first()[3:],
        range(-1000, 199_003),
    )


def test_forecast_outperforms_flat_baseline_on_held_out_week(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    rows = collect_sorted_rows(queries.event_volume_forecast(spark, data_dir))
    hourly_counts = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            run_sql(data_dir, plain_sql("served_hourly_counts"))
        )
    }
    assert len(rows) == 4 * 168 and all(
        row[3] == hourly_counts.get(row[:2], 0) and row[2] >= 0 for row in rows
    )

    baseline = dict(collect_sorted_rows(run_sql(data_dir, plain_sql("flat_forecast"))))
    forecast_error = sum(abs(predicted - actual) for _, _, predicted, actual in rows)
    assert forecast_error < 0.6 * sum(
        abs(baseline[event_type] - actual) for event_type, _, _, actual in rows
    )
    assert collect_sorted_rows(queries.event_volume_forecast(spark, data_dir)) == rows


def test_forecast_uses_old_history_but_ignores_timestamp_outliers(spark):
    def forecast_total(*daily_counts):
        exploded_df = create_df(
            spark, "day long, events long", daily_counts
        ).withColumn("n", explode(sequence(lit(1), "events")))
        timestamp_expr = f"timestamp_seconds(round({int(at().timestamp())} + (day - 0.5 + (n - 1) / events) * 86400))"
        events_df = exploded_df.selectExpr(
            "'system.log' AS event_type", f"{timestamp_expr} AS occurred_at"
        )
        return sum(
            row[2]
            for row in collect_sorted_rows(
                forecast.forecast_volume(events_df, at(-43_200), timedelta(days=1))
            )
        )

    assert forecast_total((-7, 2400)) == pytest.approx(2400)
    assert forecast_total((-7, 2400), (-35, 4800)) == pytest.approx(3200)
    assert forecast_total((-7, 2400), (-8, 1), (-700_000, 1)) == pytest.approx(
        2400, rel=0.01
    )
    assert forecast_total() == 0


def test_store_daily_users_preserves_sketches_from_earlier_dates_and_runs(
    spark, warehouse
):
    sketches_table = users.user_sketches_table(warehouse)
    for visits in ([(-86_400, "a"), (0, "a")], [(0, "a"), (0, "b")]):
        rows = [
            make_history_row(0, seconds=seconds, partition_key=user)
            for seconds, user in visits
        ]
        users.store_daily_users(
            create_df(spark, schemas.HISTORY_SCHEMA, rows), sketches_table
        )
    assert [
        row[1:]
        for row in collect_sorted_rows(users.active_users(sketches_table.read()))
    ] == [(1, 1), (2, 2)]


def roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (pd.Series(scores).rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def log_loss(probabilities, labels):
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def test_cancellation_model_outperforms_baselines_on_held_out_orders(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    predictions = collect_sorted_rows(queries.order_cancellation_model(spark, data_dir))
    held_out_orders = collect_sorted_rows(
        run_sql(data_dir, plain_sql("held_out_orders"))
    )
    assert [row[:2] for row in predictions] == [row[:2] for row in held_out_orders]

    probabilities = np.array([row[2] for row in predictions])
    _, cancelled, amounts, base_rate = map(np.array, zip(*held_out_orders))
    assert roc_auc(probabilities, cancelled) > roc_auc(amounts, cancelled)
    assert log_loss(probabilities, cancelled) < 0.95 * log_loss(base_rate, cancelled)
    assert (
        collect_sorted_rows(queries.order_cancellation_model(spark, data_dir))
        == predictions
    )


@pytest.mark.parametrize(
    "statuses", [[], ["cancelled"] * 3, ["paid", "cancelled", "paid"]]
)
def test_probabilities_are_strictly_between_zero_and_one(spark, warehouse, statuses):
    amounts = [Decimal("-5"), Decimal("9999999999.99"), Decimal("20")]
    orders_df = create_df(
        spark,
        schemas.DATASET_SCHEMAS["source_orders"],
        [
            (n, 1, status, amounts[n % 3], at(), at())
            for n, status in enumerate(["new"] * 3 + statuses)
        ],
    )
    model_table = cancellation.cancellation_model_table(warehouse)
    cancellation.train(orders_df.where(col("status") != "new"), model_table)
    assert all(
        0 < row[2] < 1
        for row in collect_sorted_rows(cancellation.score(orders_df, model_table))
    )
