"""Build filters from the keys or dates in a batch to prune scans of large tables."""

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, year

MAX_LISTED_VALUES = 2_000


def collect_distinct_dates(df: DataFrame, column: str) -> set[datetime.date]:
    """Collect a column's distinct dates to the driver. Python's date range bounds the result size."""
    in_range = df.filter(year(column).between(datetime.MINYEAR, datetime.MAXYEAR))
    return set(in_range.select(column).distinct().toArrow()[column].to_pylist())


def build_date_predicate(df: DataFrame, column: str) -> Callable[[datetime.date], bool]:
    """Return a predicate for `DatedTable.read` that matches the dates in a column."""
    return collect_distinct_dates(df, column).__contains__


def build_semi_join_filter(
    keys_df: DataFrame, column: str, *, unique: bool = False
) -> Callable[[DataFrame], DataFrame]:
    """Return a filter that keeps the rows whose `column` value appears in `keys_df`.

    A small key set becomes an IN predicate, letting the scan skip buckets and pages. A larger one uses a semi join.
    Set `unique` if the keys are already distinct, to avoid an aggregation.
    """
    non_null_keys = keys_df.select(column).dropna()
    distinct_keys = non_null_keys if unique else non_null_keys.distinct()
    hex_keys = [
        row[0]
        for row in distinct_keys.select(F.hex(col(column).cast("string"))).take(
            MAX_LISTED_VALUES + 1
        )
    ]
    if len(hex_keys) > MAX_LISTED_VALUES:
        return lambda df: df.join(distinct_keys, column, "left_semi").select(df.columns)
    data_type = keys_df.schema[column].dataType.simpleString()
    literals = ", ".join(
        f"CAST(string(X'{hex_key}') AS {data_type})" for hex_key in sorted(hex_keys)
    )
    return lambda df: df.filter(f"{column} IN ({literals})" if hex_keys else "false")
