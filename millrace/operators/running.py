"""Skew-resistant running aggregates per key.

A plain window sorts all rows of a key in a single task. Here each key's rows are split into contiguous
blocks. Each block is pre-aggregated, a small window over those aggregates computes each block's
carry-in from the other blocks, and the carry-in is added to the block as one extra row. The main window
is then partitioned by key and block.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    desc,
    lit,
    shiftright,
    struct,
)

from millrace.storage.scratch import checkpoint

HOT_KEY_ROWS = 100_000
OFFSET_BLOCK_BITS = 16


@dataclass(frozen=True)
class RunningAggregate:
    fold: Callable[[str], Column]
    value: Column
    direction: Callable[[str], Column]


def before(agg_func: Callable[[str], Column], value: Column) -> RunningAggregate:
    """Apply `agg_func` (`F.sum`, `F.min` or `F.max`) to `value` over the key's preceding rows; null if none exist."""
    return RunningAggregate(agg_func, value, asc)


def after(agg_func: Callable[[str], Column], value: Column) -> RunningAggregate:
    """Like `before`, but aggregate over the key's following rows."""
    return RunningAggregate(agg_func, value, desc)


@dataclass(frozen=True)
class Ordering:
    """A window specification: partition by `key` and sort by `order`.

    `block` splits a key's rows into contiguous ranges and must be non-decreasing in `order`. Use None
    for data that is known to have no hot keys.
    """

    key: Sequence[str]
    order: Sequence[str]
    block: Column | None

    def fitted_to(self, df: DataFrame) -> "Ordering":
        """Disable block splitting if `df` has no hot keys. Counting is cheaper than aggregating tiny blocks."""
        hot_keys = df.groupBy(*self.key).count().filter(col("count") > HOT_KEY_ROWS)
        return Ordering(self.key, self.order, None) if hot_keys.isEmpty() else self


def offset_block() -> Column:
    """Return the block expression for rows ordered by (kafka_partition, kafka_offset)."""
    return struct(
        "kafka_partition",
        shiftright("kafka_offset", OFFSET_BLOCK_BITS).alias("stretch"),
    )


def _window_aggregates(
    totals: dict[str, RunningAggregate],
    partition: Sequence[str],
    order: Sequence[str],
    order_prefix: Sequence[Column] = (),
) -> dict[str, Column]:
    def build_window(agg: RunningAggregate) -> Window:
        window = Window.partitionBy(*partition).orderBy(
            *order_prefix, *map(agg.direction, order)
        )
        return window.rowsBetween(Window.unboundedPreceding, -1)

    return {
        name: agg.fold(name).over(build_window(agg)) for name, agg in totals.items()
    }


def with_running_aggregates(
    df: DataFrame, ordering: Ordering, **totals: RunningAggregate
) -> DataFrame:
    """Add one column per aggregate. To emulate `lag(x)`, take the max `struct(order..., x)` of the preceding rows."""
    df = df.withColumns({name: agg.value for name, agg in totals.items()})
    if ordering.block is None:
        return df.withColumns(_window_aggregates(totals, ordering.key, ordering.order))

    block_key = [*ordering.key, "_block"]
    df = checkpoint(df.withColumn("_block", ordering.block))
    carry_in = (
        df.groupBy(*block_key)
        .agg(*(agg.fold(name).alias(name) for name, agg in totals.items()))
        .withColumns(_window_aggregates(totals, ordering.key, ["_block"]))
        .dropna("all", subset=list(totals))
        .withColumn("_inherited", lit(True))
    )
    return (
        df.unionByName(carry_in, allowMissingColumns=True)
        .withColumns(
            _window_aggregates(
                totals, block_key, ordering.order, [asc_nulls_last("_inherited")]
            )
        )
        .filter(col("_inherited").isNull())
        .drop("_block", "_inherited")
    )
