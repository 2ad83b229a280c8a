"""Materialize table state from a change log: current state, point-in-time state and incremental merges."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from millrace.cdc.decode import SNAPSHOT_PARTITION, ChangeLog, decode_mutations
from millrace.operators.keyed import compare_rows, latest_per_key
from millrace.schemas import CHANGE_POSITION
from millrace.storage.keyed import KeyedTable


def get_latest_mutations(mutations: DataFrame) -> DataFrame:
    """Return the latest mutation for each id, including deletes."""
    return latest_per_key(mutations, ["id"], CHANGE_POSITION)


def get_current_rows(records: DataFrame, log: ChangeLog) -> DataFrame:
    """Return the non-deleted rows after applying the full change log."""
    return (
        get_latest_mutations(decode_mutations(records, log))
        .filter(~col("deleted"))
        .select("id", *log.values)
    )


def get_rows_as_of(
    records: DataFrame, log: ChangeLog, as_of: datetime.datetime
) -> DataFrame:
    """Return the non-deleted rows after applying changes committed up to `as_of`, including late arrivals."""
    mutations = decode_mutations(records, log).filter(col("changed_at") <= as_of)
    return (
        get_latest_mutations(mutations)
        .filter(~col("deleted"))
        .select("id", *log.values, "changed_at")
    )


def apply_changes(
    records: DataFrame, log: ChangeLog, table: KeyedTable, run_no: int | None = None
) -> None:
    """Upsert a batch into a current-state table. The batch may contain replayed or out-of-order changes."""
    table.upsert(decode_mutations(records, log).withColumn("run_no", lit(run_no)))


def apply_snapshot(source: DataFrame, table: KeyedTable) -> None:
    """Upsert a source snapshot into its current-state table. Any logged change, earlier or later, takes precedence."""
    snapshot_position = dict(zip(CHANGE_POSITION, (lit(SNAPSHOT_PARTITION), lit(-1))))
    table.upsert(source.withColumns(snapshot_position), unique=True)


def merge_changes(records: DataFrame, log: ChangeLog, table: KeyedTable) -> DataFrame:
    """Run `apply_changes` and return the new values and `merge_action` of each id present before or after the merge."""
    previous_state = table.read()
    apply_changes(records, log, table)
    diff_type = col("difference")
    action = (
        when(diff_type == "insert", "inserted")
        .when(diff_type == "update", "updated")
        .when(diff_type == "delete", "deleted")
        .otherwise("unchanged")
    )
    return compare_rows(previous_state, table.read(), ["id"], log.values).select(
        "id", "new.*", action.alias("merge_action")
    )
