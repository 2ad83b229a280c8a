"""Operators on keyed rows: top-N, deduplication, lookup joins and diffs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, struct, when, xxhash64


def top_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key, numbered from 1 in `rank_col`.

    Spark applies a literal limit on a row number both before and after the shuffle, so a hot key
    shuffles at most `limit` rows from each map task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row that sorts highest on the `order_by` columns."""
    return top_per_key(
        df, key_cols, [desc(name) for name in order_by], 1, "_recency"
    ).drop("_recency")


def lookup_join(
    facts: DataFrame, dimension: DataFrame, join_key: str, how: str = "left"
) -> DataFrame:
    """Join a potentially skewed fact table to a dimension with one row per join key.

    Adaptive query execution splits a skewed join partition only if both sides read directly from a shuffle.
    A dimension that was just aggregated or is bucketed by the key needs no shuffle, which would leave the
    hot key in one task. Also joining on the key's hash forces a shuffle on both sides. Spark still
    broadcasts the dimension if it is small enough.
    """
    key_hash = xxhash64(join_key)
    joined = facts.withColumn("_hash", key_hash).join(
        dimension.withColumn("_hash", key_hash), [join_key, "_hash"], how
    )
    return joined.drop("_hash")


def compare_rows(
    old: DataFrame,
    new: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
    *,
    nullable_key: bool = False,
) -> DataFrame:
    """Diff two tables with unique keys using a full outer join.

    Returns the key columns, the structs `old` and `new` (null where that side lacks the key) and `difference`:
    'insert', 'delete', 'update' if any of `value_cols` differs, or null. Value comparison is null-safe.
    `nullable_key` also makes the join null-safe, at the cost of a shuffle that bucketed tables otherwise avoid.
    """
    left = old.select(
        *key_cols, struct(*old.drop(*key_cols).columns).alias("old")
    ).alias("l")
    right = new.select(
        *key_cols, struct(*new.drop(*key_cols).columns).alias("new")
    ).alias("r")
    key_pairs = {name: (col(f"l.{name}"), col(f"r.{name}")) for name in key_cols}
    join_condition = [
        a.eqNullSafe(b) if nullable_key else a == b for a, b in key_pairs.values()
    ]
    before, after = (
        struct(*(f"{side}.{name}" for name in value_cols)) for side in ("old", "new")
    )
    change_type = (
        when(col("old").isNull(), "insert")
        .when(col("new").isNull(), "delete")
        .when(before != after, "update")
    )
    return left.join(right, join_condition, "full").select(
        *(coalesce(*pair).alias(name) for name, pair in key_pairs.items()),
        "old",
        "new",
        change_type.alias("difference"),
    )
