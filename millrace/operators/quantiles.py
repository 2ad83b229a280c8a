"""Exact order statistics for groups of any size.

Spark's `percentile` and `median` hold all distinct values of a group in one task's memory. Here the
values stay in a distributed histogram, and cumulative counts give each value's rank range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log1p, signum, when, zeroifnull

from millrace.functions.numbers import ceil_div, div
from millrace.operators.running import Ordering, after, before, with_running_aggregates

# Blocks are narrow bands on a logarithmic scale, so the block count is bounded for any range of values.
_BANDS_PER_LOG_UNIT = 1024


def with_ranks(
    histogram: DataFrame, key_cols: Sequence[str], value_col: str, weight: Column
) -> DataFrame:
    """Add `first_rank`, `last_rank` and `group_size` to a histogram with one row per key and value."""
    band = signum(value_col) * floor(log1p(F.abs(value_col)) * _BANDS_PER_LOG_UNIT)
    cumulative_counts = with_running_aggregates(
        histogram,
        Ordering(key_cols, [value_col], band),
        _below=before(F.sum, weight),
        _above=after(F.sum, weight),
    )
    below = zeroifnull("_below")
    above = zeroifnull("_above")
    ranks = {
        "first_rank": below + 1,
        "last_rank": below + weight,
        "group_size": below + weight + above,
    }
    return cumulative_counts.withColumns(ranks).drop("_below", "_above")


def _value_at_rank(value_col: str, rank: Column) -> Column:
    return F.max(
        when(rank.between(col("first_rank"), col("last_rank")), col(value_col))
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate `with_ranks` output to the nearest-rank percentile given by `percent`."""
    return _value_at_rank(value_col, ceil_div(col("group_size") * percent, 100))


def median(value_col: str) -> Column:
    """Aggregate `with_ranks` output to the median, averaging the two middle values of an even-sized group."""
    return (
        percentile(value_col, 50)
        + _value_at_rank(value_col, div(col("group_size"), 2) + 1)
    ) / 2
