"""Data quality checks, and a runner that evaluates all of a table's checks in a single pass."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    grouping,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from millrace.functions.times import to_utc_ntz


def _sum_or_zero(parts: Column) -> Column:
    return zeroifnull(F.sum(parts))


@dataclass(frozen=True)
class Check:
    """A table metric and the condition it must satisfy.

    The metric is computed in two stages: `part` is a partial aggregate per group, and `combine` merges the
    partial results. If `per_value_of` is set, rows are grouped by that column; otherwise any grouping is valid.
    """

    name: str
    expectation: str
    part: Column
    per_value_of: str | None = None
    combine: Callable[[Column], Column] = _sum_or_zero
    passes: Callable[[Column], Column] = lambda observed: observed == 0

    def named(self, name: str) -> "Check":
        return replace(self, name=name)


def row_count() -> Check:
    return Check(
        "row_count", "has rows", count("*"), passes=lambda observed: observed > 0
    )


def missing_count(column: str) -> Check:
    return Check(
        f"missing_count.{column}",
        f"{column} is never null",
        count_if(col(column).isNull()),
    )


def duplicate_count(column: str) -> Check:
    """Count the distinct non-null values that occur more than once, not the duplicate rows."""
    return Check(
        f"duplicate_count.{column}",
        f"no {column} occurs twice",
        (count(column) > 1).cast("int"),
        column,
    )


def invalid_count(column: str, valid_values: Sequence[str]) -> Check:
    """Count the rows with a non-null value outside `valid_values`."""
    expectation = f"{column} is one of {', '.join(valid_values)}"
    return Check(
        f"invalid_count.{column}",
        expectation,
        count_if(~col(column).isin(*valid_values)),
    )


def invalid_value_count(column: str, valid_values: Sequence[str]) -> Check:
    """Count the distinct non-null values outside `valid_values`."""
    row_check = invalid_count(column, valid_values)
    return Check(
        f"invalid_value_count.{column}",
        row_check.expectation,
        (row_check.part > 0).cast("int"),
        column,
    )


def below_minimum_count(column: str, minimum: int) -> Check:
    return Check(
        f"invalid_count.{column}",
        f"{column} is at least {minimum}",
        count_if(col(column) < minimum),
    )


def freshness(column: str, scanned_at: datetime, max_age: timedelta) -> Check:
    """Check the age in seconds of a column's latest wall-clock timestamp. Fails if there is no timestamp."""
    now = to_utc_ntz(lit(scanned_at))
    return Check(
        f"freshness.{column}",
        f"the newest {column} is under {max_age.total_seconds():g} seconds old",
        F.max(column),
        combine=lambda latest: (now - F.max(latest)).cast("decimal(20,6)"),
        passes=lambda age: age < max_age.total_seconds(),
    )


def _run_on_table(table_name: str, df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    group_cols = list(
        dict.fromkeys(check.per_value_of for check in checks if check.per_value_of)
    )
    partial_aggs = [check.part.alias(f"part_{i}") for i, check in enumerate(checks)]
    if len(group_cols) > 1:
        grouping_flags = [
            (grouping(column) == 0).alias(f"per_{column}") for column in group_cols
        ]
        grouped = df.groupingSets([[column] for column in group_cols], *group_cols).agg(
            *partial_aggs, *grouping_flags
        )
        in_grouping_set = [
            col(f"per_{check.per_value_of or group_cols[0]}") for check in checks
        ]
    else:
        grouped, in_grouping_set = df.groupBy(*group_cols).agg(*partial_aggs), [
            lit(True)
        ] * len(checks)

    def build_result(i: int, check: Check) -> Column:
        observed = check.combine(when(in_grouping_set[i], col(f"part_{i}"))).cast(
            "double"
        )
        return struct(
            lit(f"{table_name}.{check.name}").alias("check_name"),
            when(check.passes(observed), "pass").otherwise("fail").alias("outcome"),
            observed.alias("observed_value"),
            lit(f"expects that {check.expectation}").alias("details"),
        )

    results = array(*(build_result(i, check) for i, check in enumerate(checks)))
    return grouped.agg(results.alias("results")).select(inline("results"))


def run_checks(
    tables: Mapping[str, DataFrame], checks: Mapping[str, Sequence[Check]]
) -> DataFrame:
    """Return one row per check: `check_name`, `outcome`, `observed_value`, `details`. Each table is read once."""
    return reduce(
        DataFrame.union,
        (_run_on_table(name, df, checks[name]) for name, df in tables.items()),
    )
