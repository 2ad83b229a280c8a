"""Decode CDC envelopes into typed change events and per-key mutations.

An envelope holds the `before` and `after` row images and an `op`: r (snapshot read), c (insert),
u (update) or d (delete). Changes are applied in log order, never by timestamp.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, when

from millrace.functions.json import (
    BIGINT,
    EPOCH_MILLIS,
    MONEY,
    TEXT,
    Field,
    object_field,
)
from millrace.operators.parse import with_json_fields
from millrace.schemas import CHANGE_POSITION

# Sentinel partition that makes snapshot rows sort before every change in the log.
SNAPSHOT_PARTITION = -1


@dataclass(frozen=True)
class ChangeLog:
    """CDC configuration for a source table with a 64-bit `id` and the given `fields`; other fields are ignored.

    `records` and `extract` name the datasets that hold the change log and a full extract of the table.
    `times_as_epoch_millis` is true if the connector writes timestamps as epoch milliseconds instead of ISO 8601.
    """

    table: str
    topic: str
    fields: Mapping[str, Field]
    records: str
    extract: str
    times_as_epoch_millis: bool

    @property
    def values(self) -> list[str]:
        return list(self.fields)


ORDERS = ChangeLog(
    table="orders",
    topic="cdc.mysql.inventory.orders",
    fields={"customer_id": BIGINT, "status": TEXT, "amount": MONEY},
    records="order_records",
    extract="source_orders",
    times_as_epoch_millis=True,
)
CUSTOMERS = ChangeLog(
    table="customers",
    topic="cdc.postgres.public.customers",
    fields={"email": TEXT, "full_name": TEXT, "status": TEXT},
    records="customer_records",
    extract="source_customers",
    times_as_epoch_millis=False,
)
CHANGE_LOGS = (ORDERS, CUSTOMERS)


def row_image() -> Column:
    """Return the `before` image for a delete and the `after` image otherwise."""
    return when(col("op") == "d", col("before")).otherwise(col("after"))


def decode_changes(records: DataFrame, log: ChangeLog) -> DataFrame:
    """Decode each record into one row, with `usable` false if the op is unknown or the id is missing.

    `committed_at` is the database commit time. `changed_at` falls back to the arrival time if that is null.
    """
    row_field = object_field({"id": BIGINT, **log.fields})
    envelope = {
        "op": TEXT,
        "before": row_field,
        "after": row_field,
        "source": object_field({"ts_ms": EPOCH_MILLIS}),
    }
    is_valid = col("op").isin("r", "c", "u", "d") & row_image()["id"].isNotNull()
    return with_json_fields(records, "record_value", envelope).select(
        *CHANGE_POSITION,
        is_valid.eqNullSafe(True).alias("usable"),
        "op",
        "before",
        "after",
        "appended_at",
        col("source.ts_ms").alias("committed_at"),
        coalesce("source.ts_ms", "appended_at").alias("changed_at"),
    )


def decode_valid_changes(records: DataFrame, log: ChangeLog) -> DataFrame:
    """Decode records and drop invalid changes. Duplicates are retained; see `deduplicate_changes`."""
    return decode_changes(records, log).filter("usable").drop("usable")


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate changes by log position, since a record may be read more than once."""
    return changes.dropDuplicates(list(CHANGE_POSITION))


def flatten_changes(records: DataFrame, log: ChangeLog) -> DataFrame:
    """Return one flat row per log position, with null payload columns for invalid changes."""
    payload_cols = {
        "op": col("op"),
        **{name: row_image()[name] for name in ("id", *log.values)},
        "before_id": col("before.id"),
        "changed_at": col("changed_at"),
    }
    masked_cols = [
        when(col("usable"), value).alias(name) for name, value in payload_cols.items()
    ]
    return (
        decode_changes(records, log)
        .select(*CHANGE_POSITION, "usable", *masked_cols)
        .distinct()
    )


def to_mutations(
    changes: DataFrame, log: ChangeLog, keep: Sequence[str] = ()
) -> DataFrame:
    """Expand each change into one upsert or delete per affected id. A primary key update produces both."""
    is_key_update = (col("op") == "u") & (col("before.id") != col("after.id"))
    ids = when(is_key_update, array("before.id", "after.id")).otherwise(
        array(row_image()["id"])
    )
    is_deleted = (col("op") == "d") | (col("id") != col("after.id"))
    is_initial_snapshot = (col("op") == "r") & (col("kafka_offset") < 0)
    partition = when(is_initial_snapshot, SNAPSHOT_PARTITION).otherwise(
        col("kafka_partition")
    )
    return changes.withColumns(
        {"id": explode(ids), "kafka_partition": partition}
    ).select(
        "id",
        *(when(~is_deleted, col("after")[name]).alias(name) for name in log.values),
        is_deleted.alias("deleted"),
        *CHANGE_POSITION,
        "changed_at",
        *keep,
    )


def decode_mutations(records: DataFrame, log: ChangeLog) -> DataFrame:
    """Decode raw records and convert the valid changes to mutations; see `to_mutations`."""
    return to_mutations(decode_valid_changes(records, log), log)
