"""Reconcile the serving tables against their source databases and repair any drift."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    collect_list,
    count,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from millrace.operators.keyed import compare_rows
from millrace.storage.keyed import KeyedTable, Scope, everything
from millrace.storage.scratch import checkpoint


class RepairError(RuntimeError):
    """Raised when a table still differs from its source after a repair, meaning one of them changed concurrently."""


def compare_counts(
    table_pairs: Mapping[str, tuple[DataFrame, DataFrame]], max_delta: int
) -> DataFrame:
    """Return the row counts of each named (source, target) pair and whether they differ by at most `max_delta`."""

    def count_rows(table_name: str, df: DataFrame, count_col: str) -> DataFrame:
        return df.agg(lit(table_name).alias("table_name"), count("*").alias(count_col))

    count_cols = ("source_count", "target_count")
    count_dfs = [
        count_rows(name, df, col)
        for name, pair in table_pairs.items()
        for df, col in zip(pair, count_cols)
    ]
    comparison_df = (
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), count_dfs)
        .groupBy("table_name")
        .agg(*(F.sum(col).alias(col) for col in count_cols))
        .withColumn("delta", F.abs(F.col("source_count") - F.col("target_count")))
        .withColumn("ok", F.col("delta") <= max_delta)
    )
    summary_df = comparison_df.agg(
        collect_list(struct("*")).alias("pairs"), bool_and("ok").alias("all_ok")
    )
    return summary_df.select(inline("pairs"), "all_ok")


def row_differences(
    source_df: DataFrame, target_df: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Return the ids that are 'missing', 'extra' or 'different' in the target, with source and target values."""
    difference = F.col("difference")
    issue = (
        when(difference == "insert", "missing")
        .when(difference == "delete", "extra")
        .otherwise("different")
    )
    diff_df = compare_rows(
        target_df.select("id", *value_cols),
        source_df.select("id", *value_cols),
        ["id"],
        value_cols,
    )
    return diff_df.filter(difference.isNotNull()).select(
        "id",
        issue.alias("issue"),
        *(F.col("new")[name].alias(f"source_{name}") for name in value_cols),
        *(F.col("old")[name].alias(f"target_{name}") for name in value_cols),
    )


def compute_corrections(
    table: KeyedTable, expected_df: DataFrame, scope: Scope = everything
) -> DataFrame:
    """Return the rows to upsert so that the table matches `expected_df` within `scope`, omitting unchanged keys.

    The `action` column is 'insert', 'update' or 'delete'. Deletes retain the deleted row's values.
    """
    value_cols = [name for name in table.columns if name not in table.key]
    diff_df = compare_rows(
        table.state(scope),
        expected_df,
        table.key,
        value_cols,
        nullable_key=not table.bucketed,
    )
    old, new = F.col("old"), F.col("new")
    action = when(old["deleted"], when(new.isNotNull(), "insert")).otherwise(
        F.col("difference")
    )
    return diff_df.select(
        *table.key,
        action.alias("action"),
        *(
            when(new.isNull(), old[name]).otherwise(new[name]).alias(name)
            for name in value_cols
        ),
        *(old[name].alias(name) for name in table.order if name not in value_cols),
        (zeroifnull(old["revision"]) + 1).alias("revision"),
        new.isNull().alias("deleted"),
    ).filter(F.col("action").isNotNull())


def repair_from_snapshot(snapshot_df: DataFrame, table: KeyedTable) -> DataFrame:
    """Resync a drifted table from a fresh source snapshot and return the applied corrections.

    A correction takes precedence over the stored row but not over later changes in the log, so the streaming
    job can resume afterwards.
    """
    expected_df = snapshot_df.select(*table.columns)
    corrections_df = checkpoint(compute_corrections(table, expected_df))
    table.upsert(corrections_df, unique=True)
    if not compute_corrections(table, expected_df).isEmpty():
        raise RepairError(f"{table.name} still differs from its source")
    value_cols = [name for name in table.columns if name not in table.key]
    return corrections_df.select(
        *table.key, F.col("action").alias("repair"), *value_cols
    )
