"""Data quality scan for the serving tables."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, octet_length, struct

from millrace.events.contract import PRODUCERS
from millrace.functions.times import to_utc_ntz
from millrace.quality import checks
from millrace.quality.checks import Check
from millrace.storage.warehouse import Table

# Business rules for the serving tables.
ORDER_STATUSES = ("created", "paid", "shipped", "cancelled")
CUSTOMER_STATUSES = ("active", "trial", "inactive", "suspended")
MAX_EVENT_AGE = timedelta(minutes=15)

# The declared widths of the serving tables' text columns, in UTF-8 bytes.
TEXT_WIDTHS = {
    "events_realtime": {
        "event_id": 36,
        "event_type": 100,
        "producer": 64,
        "correlation_id": 36,
        "partition_key": 100,
        "source_topic": 255,
    },
    "orders_current": {"status": 32},
    "customers_current": {"email": 320, "full_name": 255, "status": 32},
}

SERVING_KEYS = {
    "events_realtime": "event_id",
    "orders_current": "id",
    "customers_current": "id",
}


@dataclass(frozen=True)
class Verdict:
    """The result rows of a validation job and its overall pass/fail status."""

    results: DataFrame
    passed: bool


def serving_checks(scanned_at: datetime) -> dict[str, list[Check]]:
    """Build the checks for each serving table: row count, non-null and unique key, and table-specific rules."""
    table_checks = {
        "events_realtime": [
            checks.missing_count("occurred_at"),
            checks.freshness("occurred_at", scanned_at, MAX_EVENT_AGE),
            checks.invalid_count("producer", PRODUCERS),
        ],
        "orders_current": [
            checks.below_minimum_count("amount", 0),
            checks.invalid_count("status", ORDER_STATUSES),
        ],
        "customers_current": [
            checks.duplicate_count("email"),
            checks.invalid_count("status", CUSTOMER_STATUSES),
        ],
    }
    return {
        table: [
            checks.row_count(),
            checks.missing_count(key),
            checks.duplicate_count(key),
            *table_checks[table],
        ]
        for table, key in SERVING_KEYS.items()
    }


def scan_serving_tables(
    tables: Mapping[str, DataFrame], scanned_at: datetime, scan_results: Table
) -> Verdict:
    """Run all checks on the serving tables and append the results to `scan_results`."""
    scan_id = str(uuid.uuid4())
    audit_cols = {"scan_id": lit(scan_id), "scanned_at": to_utc_ntz(lit(scanned_at))}
    scan_results.append(
        checks.run_checks(tables, serving_checks(scanned_at))
        .withColumns(audit_cols)
        .coalesce(1)
    )
    results_df = scan_results.read().filter(col("scan_id") == scan_id)
    return Verdict(
        results_df, passed=results_df.filter(col("outcome") == "fail").isEmpty()
    )


def width_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report values that exceed their declared width. Parquet stores them in full, but other stores may not."""

    def get_byte_lengths(table: str) -> DataFrame:
        length_structs = [
            struct(
                lit(column).alias("column_name"),
                octet_length(column).alias("byte_length"),
                lit(width).alias("max_bytes"),
            )
            for column, width in TEXT_WIDTHS[table].items()
        ]
        row_key = col(SERVING_KEYS[table]).cast("string").alias("row_key")
        return tables[table].select(
            lit(table).alias("table_name"), row_key, inline(array(*length_structs))
        )

    return reduce(DataFrame.union, map(get_byte_lengths, tables)).filter(
        col("byte_length") > col("max_bytes")
    )
