"""Table definitions for the platform: names, schemas, keys and storage layout."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from millrace import schemas
from millrace.schemas import CHANGE_POSITION, EVENT_POSITION
from millrace.storage.dated import DatePartitionedTable
from millrace.storage.keyed import KeyedTable
from millrace.storage.warehouse import Table, Warehouse

EVENT_HOURLY_SCHEMA = (
    "event_hour timestamp_ntz, producer string, event_type string, "
    "event_count bigint, avg_producer_latency_ms double, last_ingested_at timestamp_ntz"
)
CUSTOMER_ORDERS_SCHEMA = (
    "customer_id bigint, email string, full_name string, customer_status string, "
    "order_count bigint, lifetime_value decimal(22,2), latest_order_id bigint"
)


def events_realtime(warehouse: Warehouse) -> KeyedTable:
    """Return the events serving table, which holds the latest delivery per event ID."""
    ddl = (
        "event_id string, event_type string, event_version int, producer string, "
        "occurred_at timestamp_ntz, ingested_at timestamp_ntz, correlation_id string, partition_key string, "
        "payload_json string, source_topic string, kafka_partition int, kafka_offset bigint"
    )
    return KeyedTable(
        warehouse, "analytics.events_realtime", ddl, ["event_id"], EVENT_POSITION
    )


def _current_state_table(
    warehouse: Warehouse, name: str, value_columns_ddl: str
) -> KeyedTable:
    ddl = f"id bigint, {value_columns_ddl}, kafka_partition int, kafka_offset bigint, run_no int"
    return KeyedTable(
        warehouse,
        name,
        ddl,
        ["id"],
        CHANGE_POSITION,
        hidden=[*CHANGE_POSITION, "run_no"],
    )


def orders_current(
    warehouse: Warehouse, name: str = "analytics.orders_current"
) -> KeyedTable:
    """Return the orders serving table, which holds the current state derived from CDC."""
    return _current_state_table(
        warehouse, name, "customer_id bigint, status string, amount decimal(12,2)"
    )


def customers_current(
    warehouse: Warehouse, name: str = "analytics.customers_current"
) -> KeyedTable:
    """Return the customers serving table, which holds the current state derived from CDC."""
    return _current_state_table(
        warehouse, name, "email string, full_name string, status string"
    )


def event_history(warehouse: Warehouse) -> DatePartitionedTable:
    """Return the table of all accepted event deliveries. `load_id` identifies the batch that wrote each row."""
    return DatePartitionedTable(
        warehouse,
        "bronze.events",
        f"{schemas.HISTORY_SCHEMA}, load_id string",
        "event_date",
    )


def valid_events(warehouse: Warehouse) -> Table:
    """Return the table of decoded events that passed strict validation."""
    return Table(
        warehouse, "bronze.valid_events", f"{schemas.EVENT_SCHEMA}, load_id string"
    )


def quarantine(warehouse: Warehouse) -> Table:
    """Return the table of raw records that failed strict validation, with their rejection reasons."""
    ddl = (
        "topic string, kafka_partition int, kafka_offset bigint, "
        "record_key string, record_value string, reasons string, load_id string"
    )
    return Table(warehouse, "bronze.quarantine", ddl)


def unique_events(warehouse: Warehouse) -> Table:
    """Return the deduplicated events table (first delivery of each event) for append-only consumers."""
    ddl = (
        "event_id string, event_type string, producer string, occurred_at timestamp, "
        "source_topic string, kafka_partition int, kafka_offset bigint, load_id string"
    )
    return Table(warehouse, "bronze.unique_events", ddl)


def change_audit(warehouse: Warehouse) -> Table:
    """Return the audit table of all usable CDC records, with their before and after row images."""
    ddl = (
        "change_id string, source_table string, kafka_partition int, kafka_offset bigint, op string, "
        "id bigint, changed_at timestamp, before_json string, after_json string"
    )
    return Table(
        warehouse,
        "bronze.change_audit",
        ddl,
        sorted_by=["source_table", *CHANGE_POSITION],
    )


def fct_event_hourly(warehouse: Warehouse) -> Table:
    """Return the fact table of event volume and latency per hour, producer and event type."""
    return Table(
        warehouse,
        "marts.fct_event_hourly",
        EVENT_HOURLY_SCHEMA,
        bucketed_by=["event_hour"],
    )


def dim_customer_orders(warehouse: Warehouse) -> Table:
    """Return the dimension table of current customers with their current order totals."""
    return Table(
        warehouse,
        "marts.dim_customer_orders",
        CUSTOMER_ORDERS_SCHEMA,
        bucketed_by=["customer_id"],
    )


def metric_hourly(warehouse: Warehouse) -> DatePartitionedTable:
    """Return the table of monitoring time series, downsampled to hourly resolution."""
    ddl = (
        "metric string, labels_json string, sample_hour timestamp, sample_count bigint, "
        "min_value double, max_value double, avg_value double, closing_value double, sample_date date"
    )
    return DatePartitionedTable(
        warehouse, "monitoring.metric_hourly", ddl, "sample_date"
    )


def scan_results(warehouse: Warehouse) -> Table:
    """Return the data quality scan history table, with one row per check per scan."""
    ddl = (
        "scan_id string, scanned_at timestamp_ntz, check_name string, "
        "outcome string, observed_value double, details string"
    )
    return Table(warehouse, "quality.scan_results", ddl)


def build_results(warehouse: Warehouse) -> Table:
    """Return the hourly build history table, with one row per model, test and scan in each build."""
    ddl = "build_id string, scanned_at timestamp, node string, outcome string, observed bigint"
    return Table(warehouse, "quality.build_results", ddl)


def context_index(warehouse: Warehouse) -> KeyedTable:
    """Return the assistant's retrieval index of chunks and their embeddings."""
    ddl = (
        "chunk_id string, path string, kind string, chunk_index int, "
        "content string, content_hash string, embedding array<double>"
    )
    return KeyedTable(warehouse, "context.chunks", ddl, ["chunk_id"], bucketed=False)


@dataclass(frozen=True)
class ServingTables:
    """The three serving tables maintained by the streaming jobs and read by all downstream jobs."""

    events: KeyedTable
    orders: KeyedTable
    customers: KeyedTable

    @classmethod
    def of(cls, warehouse: Warehouse) -> "ServingTables":
        return cls(
            events_realtime(warehouse),
            orders_current(warehouse),
            customers_current(warehouse),
        )

    def by_name(self) -> dict[str, KeyedTable]:
        return {
            "events_realtime": self.events,
            "orders_current": self.orders,
            "customers_current": self.customers,
        }

    def read(self) -> dict[str, DataFrame]:
        return {name: table.read() for name, table in self.by_name().items()}
