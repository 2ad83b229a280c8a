"""CDC feeds for downstream consumers: retraction rows, the audit table and the initial snapshot."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    current_timestamp,
    lit,
    pmod,
    posexplode,
    struct,
    unix_millis,
    when,
)
from pyspark.sql.types import DecimalType, StructType, TimestampType

from millrace.cdc.decode import ChangeLog, deduplicate_changes, row_image
from millrace.functions.json import to_compact_json
from millrace.functions.numbers import floor_div
from millrace.operators.positions import filter_new_offsets
from millrace.schemas import CHANGE_POSITION
from millrace.storage.lease import sole_writer
from millrace.storage.scratch import checkpoint
from millrace.storage.warehouse import Table

TOPIC_PARTITIONS = 3

# Snapshot records get negative offsets so that they sort before every record in the log.
_SNAPSHOT_OFFSET_BASE = -(2**62)


def to_retraction_rows(changes: DataFrame) -> DataFrame:
    """Convert changes to +I, -U, +U and -D rows. Consumers maintain totals by adding + rows and subtracting - rows."""

    def literal_array(*values: str) -> Column:
        return array(*map(lit, values))

    op = col("op")
    row_kinds = (
        when(op == "d", literal_array("-D"))
        .when(op != "u", literal_array("+I"))
        .when(col("before.id").isNull(), literal_array("+U"))
        .otherwise(literal_array("-U", "+U"))
    )
    image = when(col("row_kind").startswith("-"), col("before")).otherwise(col("after"))
    return (
        deduplicate_changes(changes)
        .select("*", posexplode(row_kinds).alias("row_no", "row_kind"))
        .withColumn("shown", image)
        .select(*CHANGE_POSITION, "row_no", "row_kind", "shown.*")
    )


def _to_wire_format(
    schema: StructType, get_column: Callable[[str], Column], log: ChangeLog
) -> Column:
    """Build a struct in the CDC wire format: decimals as strings and, if configured, timestamps as epoch millis."""

    def encode_field(name: str) -> Column:
        data_type = schema[name].dataType
        if isinstance(data_type, DecimalType):
            return get_column(name).cast("string")
        if isinstance(data_type, TimestampType) and log.times_as_epoch_millis:
            return unix_millis(get_column(name))
        return get_column(name)

    return struct(*(encode_field(name).alias(name) for name in schema.names))


def to_audit_rows(changes: DataFrame, log: ChangeLog) -> DataFrame:
    """Build audit rows with both images as JSON and a deterministic `change_id` from the table and log position."""

    def image_to_json(image_col: str) -> Column:
        wire_row = _to_wire_format(
            changes.schema[image_col].dataType, col(image_col).getField, log
        )
        return when(col(image_col).isNotNull(), to_compact_json(wire_row))

    return changes.select(
        concat_ws(":", lit(log.table), *CHANGE_POSITION).alias("change_id"),
        lit(log.table).alias("source_table"),
        *CHANGE_POSITION,
        "op",
        row_image()["id"].alias("id"),
        "changed_at",
        image_to_json("before").alias("before_json"),
        image_to_json("after").alias("after_json"),
    )


def append_audit(audit_rows: DataFrame, audit_table: Table) -> None:
    """Append the rows from `to_audit_rows` that are not yet in the table. Existing rows are never modified."""
    partition_cols = ["source_table", "kafka_partition"]
    with sole_writer(audit_table.folder):
        if audit_table.exists():
            audit_table.append(
                filter_new_offsets(
                    checkpoint(audit_rows), audit_table.read(), partition_cols
                )
            )
        else:
            audit_table.append(
                audit_rows.dropDuplicates(["kafka_offset", *partition_cols])
            )


def to_snapshot_records(
    source: DataFrame, log: ChangeLog, num_partitions: int = TOPIC_PARTITIONS
) -> DataFrame:
    """Convert each row of a source table to a snapshot record that the CDC jobs can read.

    Records are assigned to partition `id mod num_partitions`, which may differ from that id's partition
    in the log. In addition to the record columns, the result has `id`, `op` and the row as `after_json`.
    """
    if num_partitions < 2:
        raise ValueError(
            "snapshot offsets need at least two partitions to stay below zero"
        )
    wire_row = _to_wire_format(source.schema, col, log)
    snapshot_time = current_timestamp()
    metadata = struct(
        lit(log.table).alias("table"), unix_millis(snapshot_time).alias("ts_ms")
    )
    envelope = struct(
        lit(None).cast("string").alias("before"),
        wire_row.alias("after"),
        metadata.alias("source"),
        lit("r").alias("op"),
    )
    return source.select(
        to_compact_json(struct("id")).alias("record_key"),
        to_compact_json(envelope).alias("record_value"),
        lit(log.topic).alias("topic"),
        pmod("id", lit(num_partitions)).cast("int").alias("kafka_partition"),
        (floor_div(col("id"), num_partitions) + _SNAPSHOT_OFFSET_BASE).alias(
            "kafka_offset"
        ),
        snapshot_time.alias("appended_at"),
        "id",
        lit("r").alias("op"),
        to_compact_json(wire_row).alias("after_json"),
    )
