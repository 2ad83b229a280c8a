"""Data tests for the models and their sources."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    inline,
    lit,
    struct,
    when,
)

from millrace.events.contract import PRODUCERS
from millrace.quality import checks
from millrace.quality.scan import SERVING_KEYS


@dataclass(frozen=True)
class ModelTest:
    """A constraint on one column of a model. Only `not_null` fails on nulls."""

    column: str
    kind: Literal["not_null", "unique", "accepted_values"]
    accepted: Sequence[str] = ()

    @property
    def name(self) -> str:
        return f"{self.column}.{self.kind}"

    def as_check(self) -> checks.Check:
        """Convert the test to a `Check` that counts its failures."""
        if self.kind == "not_null":
            return checks.missing_count(self.column).named(self.name)
        if self.kind == "unique":
            return checks.duplicate_count(self.column).named(self.name)
        return checks.invalid_value_count(self.column, self.accepted).named(self.name)

    def suspect(self, row_key: Column) -> Column:
        """Identify a potential failure by row key for `not_null`, otherwise by value. Null if the row cannot fail."""
        value = col(self.column).cast("string")
        if self.kind == "not_null":
            return when(value.isNull(), row_key)
        return (
            value if self.kind == "unique" else when(~value.isin(*self.accepted), value)
        )


def _primary_key_tests(column: str) -> list[ModelTest]:
    return [ModelTest(column, "not_null"), ModelTest(column, "unique")]


MODEL_TESTS = {
    "events_realtime": [
        *_primary_key_tests("event_id"),
        ModelTest("occurred_at", "not_null"),
    ],
    "orders_current": _primary_key_tests("id"),
    "customers_current": _primary_key_tests("id"),
    "stg_events": [
        *_primary_key_tests("event_id"),
        ModelTest("producer", "accepted_values", PRODUCERS),
        ModelTest("producer_latency_ms", "not_null"),
    ],
    "fct_event_hourly": [
        ModelTest("event_hour", "not_null"),
        ModelTest("event_count", "not_null"),
    ],
    "dim_customer_orders": [
        *_primary_key_tests("customer_id"),
        *_primary_key_tests("email"),
    ],
}

_ROW_KEYS = {
    **{table: [key] for table, key in SERVING_KEYS.items()},
    "stg_events": ["event_id"],
    "fct_event_hourly": ["event_hour", "producer", "event_type"],
    "dim_customer_orders": ["customer_id"],
}


def list_failures(relations: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per failing row or value: `test_name`, `offender` and its `row_count`."""

    def select_failure_candidates(relation: str) -> DataFrame:
        row_key = concat_ws("|", *_ROW_KEYS[relation])
        candidates = [
            struct(
                lit(f"{relation}.{test.name}").alias("test_name"),
                test.suspect(row_key).alias("offender"),
                lit(1 if test.kind == "unique" else 0).alias("allowed"),
            )
            for test in MODEL_TESTS[relation]
        ]
        return relations[relation].select(inline(array(*candidates)))

    return (
        reduce(DataFrame.union, map(select_failure_candidates, MODEL_TESTS))
        .dropna(subset="offender")
        .groupBy("test_name", "offender", "allowed")
        .agg(count("*").alias("row_count"))
        .filter(col("row_count") > col("allowed"))
        .drop("allowed")
    )
