"""Test that tables stay consistent when writes fail, are replayed or arrive out of order."""

import os
import time
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, current_date

from millrace.quality.reconcile import compute_corrections
from millrace.session import run_concurrently, temporary_settings
from millrace.storage import keyed, lease, scratch
from millrace.storage.dated import DatePartitionedTable
from millrace.storage.keyed import KeyedTable
from millrace.storage.paths import SharedPath
from millrace.storage.warehouse import MissingTableError, Table, Warehouse
from tests.support import (
    hook_before_commit_steps,
    create_df,
    local_path,
    get_physical_plan,
    collect_sorted_rows,
    crash_at_each_commit_step,
    write_rows,
)

ITEM_SCHEMA = "id bigint, value string, position int"


@pytest.fixture
def items(warehouse):
    return KeyedTable(
        warehouse,
        "analytics.items",
        ITEM_SCHEMA,
        ["id"],
        ["position"],
        hidden=["position"],
    )


def upsert(table, *rows):
    table.upsert(
        create_df(table.warehouse.spark, ITEM_SCHEMA, rows).withColumn(
            "deleted", col("value").isNull()
        )
    )


@pytest.mark.parametrize("layout", [{}, {"bucketed_by": ["id"]}])
def test_failed_replace_preserves_existing_rows(spark, warehouse, layout):
    table = Table(warehouse, "marts.numbers", "id bigint", **layout)
    table.replace(spark.range(3))
    snapshot_df = table.read()
    with pytest.raises(PySparkException):
        table.replace(spark.range(100).select((1 / (col("id") - 99)).alias("id")))
    assert table.read().count() == spark.table(table.name).count() == 3

    table.replace(table.read().filter("id > 0"))
    assert (
        snapshot_df.count(),
        table.read().count(),
        spark.table(table.name).count(),
    ) == (3, 2, 2)
    *old_versions, current_version = map(str, table.folder.glob("v*"))
    assert (warehouse.superseded_folders(), str(table.open())) == (
        old_versions,
        current_version,
    )


@pytest.mark.parametrize(
    ("name", "kind"),
    [("plain", Table), ("by_day", partial(DatePartitionedTable, date_column="day"))],
)
def test_appends_are_visible_to_sql_readers(spark, warehouse, name, kind):
    table = kind(warehouse, f"bronze.{name}", "id bigint, day date")
    for count, day in enumerate([1, 2, 2], start=1):
        table.append(create_df(spark, table.ddl, [(count, date(2026, 3, day))]))
        assert spark.table(table.name).count() == count


def test_orphaned_files_from_killed_writer_are_not_committed(spark, warehouse):
    table = Table(warehouse, "bronze.numbers", "id bigint")
    orphaned_file = (
        local_path(table.create_if_missing())
        / "_temporary/0/task_202603200000_0001_m_000000/part-0.parquet"
    )
    write_rows(orphaned_file, table.ddl, [(99,)])
    table.append(spark.range(1))
    assert collect_sorted_rows(table.read()) == [(0,)]


def test_missing_table_error_includes_table_name(items):
    with pytest.raises(MissingTableError, match="analytics.items"):
        items.read()


def test_replace_rejects_table_not_owned_by_warehouse(spark, warehouse, tmp_path):
    spark.sql(
        f"CREATE TABLE default.theirs (id bigint) USING parquet LOCATION '{tmp_path}'"
    )
    with pytest.raises(RuntimeError, match="does not belong"):
        Table(warehouse, "default.theirs", "id bigint").replace(spark.range(1))
    assert spark.table("default.theirs").isEmpty()


def test_scratch_warehouses_with_same_table_names_are_isolated(spark):
    def populate_table(value):
        table = KeyedTable(
            Warehouse.scratch(spark),
            "analytics.items",
            ITEM_SCHEMA,
            ["id"],
            ["position"],
            hidden=["position"],
        )
        for position in range(3):
            upsert(table, (position // 2, value, position))
        return table

    for value, table in zip(
        "abc",
        run_concurrently(spark, *(partial(populate_table, value) for value in "abc")),
    ):
        assert collect_sorted_rows(table.read()) == [(0, value), (1, value)]


def test_table_name_can_be_reused_after_warehouse_is_deleted(spark, items):
    upsert(items, (1, "gone", 1))
    items.warehouse.root.remove_temporary()
    assert not items.exists()
    new_table = KeyedTable(
        Warehouse.scratch(spark),
        items.name,
        ITEM_SCHEMA,
        ["id"],
        ["position"],
        hidden=["position"],
    )
    upsert(new_table, (1, "here", 1))
    assert collect_sorted_rows(spark.table(items.name)) == [(1, "here")]


def test_reopened_table_keeps_original_bucket_count(spark, items):
    upsert(items, *((n, "old", 1) for n in range(20)))
    reopened_warehouse = Warehouse(
        spark, str(items.warehouse.root), buckets=3, disposable=True
    )
    reopened_table = KeyedTable(
        reopened_warehouse,
        items.name,
        ITEM_SCHEMA,
        ["id"],
        ["position"],
        hidden=["position"],
    )
    upsert(reopened_table, *((n, "new", 2) for n in range(20)))
    assert sorted(collect_sorted_rows(reopened_table.read())) == [
        (n, "new") for n in range(20)
    ]


def test_upserts_converge_regardless_of_order(spark, items):
    upsert(items, (1, "b", 2), (1, "a", 1), (2, None, 5))
    snapshot_df = items.read()
    upsert(items, (1, "a", 1), (1, "tie", 2), (2, "replayed", 4), (3, "c", 1))
    upsert(items, (3, None, 2), (4, None, 1))
    upsert(items, (4, "revived", 2))
    assert (
        collect_sorted_rows(items.read())
        == collect_sorted_rows(spark.table(items.name))
        == [(1, "b"), (4, "revived")]
    )
    assert collect_sorted_rows(snapshot_df) == [(1, "b")]


def test_read_avoids_shuffle_and_key_lookup_prunes_to_one_bucket(spark, items):
    upsert(items, (1, "a", 1))
    upsert(items, (1, "b", 2))
    for df in (items.read(), spark.table(items.name)):
        assert "Exchange hashpartitioning" not in get_physical_plan(df)
        assert "SelectedBucketsCount: 1 out of" in get_physical_plan(
            df.filter("id = 1")
        )


@pytest.mark.parametrize(
    ("base_share", "rewrites_base"), [(0.0, True), (1000.0, False)]
)
def test_compaction_preserves_rows_and_tombstones(
    spark, items, monkeypatch, base_share, rewrites_base
):
    monkeypatch.setattr(keyed, "TIDY_AFTER_FILES", 0)
    monkeypatch.setattr(keyed, "TIDY_BASE_SHARE", base_share)
    upsert(items, (1, "a", 1), (2, "a", 1), (3, "a", 1))
    upsert(items, (1, "b", 2), (2, None, 2))
    upsert(items, (1, "c", 3))
    base_version = items.base.open().name
    items.tidy()
    assert (items.base.open().name != base_version) == rewrites_base
    stored_row_count = sum(
        table.read().count() for table in (items.base, items.recent) if table.exists()
    )
    assert stored_row_count == (3 if rewrites_base else 5)
    upsert(items, (2, "a", 1))
    assert (
        collect_sorted_rows(items.read())
        == collect_sorted_rows(spark.table(items.name))
        == [(1, "c"), (3, "a")]
    )


@pytest.mark.parametrize("base_share", [0.0, 1000.0])
def test_deleted_rows_stay_deleted_during_compaction_and_after_crash(
    spark, items, monkeypatch, base_share
):
    monkeypatch.setattr(keyed, "TIDY_AFTER_FILES", 0)
    monkeypatch.setattr(keyed, "TIDY_BASE_SHARE", base_share)

    def assert_only_live_row_visible():
        assert collect_sorted_rows(spark.sql(f"SELECT id FROM {items.name}")) == [(2,)]

    for row in [(1, "a", 1), (1, None, 2), (2, "b", 3)]:
        upsert(items, row)
    assert (
        crash_at_each_commit_step(monkeypatch, items.tidy, assert_only_live_row_visible)
        > 3
    )
    upsert(items, (3, "c", 4))
    items.tidy()
    upsert(items, (3, None, 5))
    hook_before_commit_steps(monkeypatch, assert_only_live_row_visible)
    items.tidy()


def test_filter_is_pushed_down_to_base_files_after_multiple_upserts(spark, items):
    for position in range(3):
        upsert(items, (position, "paid", position))
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        for df in (items.read(), spark.table(items.name)):
            scans = [
                line
                for line in get_physical_plan(df.filter("value = 'paid'")).splitlines()
                if "items_base[" in line
            ]
            assert [
                ("value:string" in scan, "EqualTo(value,paid)" in scan)
                for scan in scans
            ] == [(1, 1), (0, 0)]


@pytest.mark.parametrize(
    "kind",
    [
        Table,
        partial(Table, bucketed_by=["id"]),
        partial(DatePartitionedTable, date_column="day"),
    ],
)
def test_concurrent_appends_are_all_committed(spark, warehouse, kind):
    def append_rows(num_rows):
        kind(warehouse, table_name, "id bigint, day date").append(
            spark.range(num_rows).withColumn("day", current_date())
        )

    table_name = f"bronze.overlapping_{id(kind)}"
    run_concurrently(
        spark, *(partial(append_rows, num_rows) for num_rows in (200_000, 10, 3000))
    )
    assert spark.table(table_name).count() == 203_010


def test_append_from_many_tasks_writes_one_file_per_date(spark, warehouse):
    table = DatePartitionedTable(
        warehouse, "bronze.dated", "id bigint, day date", "day"
    )
    table.append(
        spark.range(0, 4400, numPartitions=16).selectExpr(
            "id", "DATE '2026-03-01' + int(id % 16) AS day"
        )
    )
    assert len(table.read().inputFiles()) == 16


def test_corrections_take_precedence_over_replays_but_not_later_changes(spark, items):
    upsert(items, (1, "wrong", 5), (2, "surplus", 5), (3, None, 5), (4, "right", 5))
    source_df = create_df(
        spark,
        "id bigint, value string",
        [(1, "fixed"), (3, "back"), (4, "right"), (5, "new")],
    )
    corrections_df = compute_corrections(items, source_df)
    assert collect_sorted_rows(corrections_df, "id", "action") == [
        (1, "update"),
        (2, "delete"),
        (3, "insert"),
        (5, "insert"),
    ]
    items.upsert(corrections_df)
    upsert(items, (1, "wrong", 5), (2, "surplus", 5))
    assert compute_corrections(items, source_df).isEmpty()
    upsert(items, (1, "later", 6), (5, None, 0))
    assert collect_sorted_rows(items.read()) == [
        (1, "later"),
        (3, "back"),
        (4, "right"),
    ]


def test_lease_held_by_another_application_blocks_writes_until_expiry(items):
    other_app_lease = local_path(items.folder) / "_leases" / "app-1@0"
    other_app_lease.parent.mkdir(parents=True)
    other_app_lease.touch()
    with pytest.raises(lease.AlreadyRunningError, match="app-1"):
        upsert(items, (1, "a", 1))
    with pytest.raises(lease.AlreadyRunningError), lease.leased(items.folder):
        pass
    os.utime(other_app_lease, (0, time.time() - lease.EXPIRY_SECONDS - 1))
    upsert(items, (1, "a", 1))
    assert list(other_app_lease.parent.iterdir()) == [other_app_lease]


def test_only_temporary_paths_can_be_removed(spark, tmp_path):
    SharedPath(spark, str(tmp_path)).remove_temporary()
    assert tmp_path.exists()


def test_scratch_folder_is_under_shared_checkpoint_root(spark):
    scratch_dir = local_path(scratch.scratch_folder(spark, "test"))
    checkpoint_root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or Path(spark.sparkContext.getCheckpointDir()).parent
    )
    assert scratch_dir.is_relative_to(local_path(checkpoint_root))
