"""The customer mart, built by full refresh or updated incrementally per customer."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from millrace import tables
from millrace.marts.staging import stg_customers
from millrace.marts.totals import IncrementalTotals
from millrace.operators.keyed import lookup_join
from millrace.operators.pruning import build_semi_join_filter
from millrace.quality.reconcile import compute_corrections
from millrace.storage.keyed import KeyedTable
from millrace.storage.warehouse import Warehouse, internal_name


def summarise_orders(staged_orders: DataFrame) -> DataFrame:
    """Aggregate orders by customer id, including cancelled orders. The latest order is the one with the highest id."""
    return staged_orders.groupBy("customer_id").agg(
        count("*").alias("order_count"),
        F.sum("amount").alias("lifetime_value"),
        F.max("order_id").alias("latest_order_id"),
    )


def _with_totals(staged_customers: DataFrame, totals: DataFrame) -> DataFrame:
    joined = staged_customers.join(totals, "customer_id", "left")
    return joined.withColumns(
        {name: zeroifnull(name) for name in ("order_count", "lifetime_value")}
    )


def customer_orders(staged_customers: DataFrame, staged_orders: DataFrame) -> DataFrame:
    """Return every customer with their order totals. Aggregating before the join avoids skew from hot customers."""
    return _with_totals(staged_customers, summarise_orders(staged_orders))


def find_orphan_orders(
    staged_orders: DataFrame, latest_customer_changes: DataFrame
) -> DataFrame:
    """Return the orders whose customer is null, unknown or deleted, with the reason in `cause`."""
    customers = latest_customer_changes.select(
        col("id").alias("customer_id"), "deleted"
    )
    cause = (
        when(col("customer_id").isNull(), "null_customer")
        .when(col("deleted").isNull(), "unknown_customer")
        .when(col("deleted"), "deleted_customer")
    )
    joined = lookup_join(staged_orders, customers, "customer_id")
    return joined.select(
        "order_id", "customer_id", "amount", cause.alias("cause")
    ).dropna(subset="cause")


@dataclass(frozen=True)
class LiveCustomerOrders:
    """The incrementally maintained mart table, with the order and customer state that it is derived from."""

    mart: KeyedTable
    orders: IncrementalTotals
    customers: KeyedTable

    @classmethod
    def of(
        cls, warehouse: Warehouse, name: str = "marts.dim_customer_orders_live"
    ) -> "LiveCustomerOrders":
        orders = replace(
            tables.orders_current(warehouse, internal_name(name, "orders")),
            sorted_by=["customer_id"],
        )
        totals_schema = "customer_id bigint, order_count bigint, lifetime_value decimal(22,2), latest_order_id bigint"
        totals = KeyedTable(
            warehouse, internal_name(name, "totals"), totals_schema, ["customer_id"]
        )
        return cls(
            KeyedTable(warehouse, name, tables.CUSTOMER_ORDERS_SCHEMA, ["customer_id"]),
            IncrementalTotals(
                orders,
                totals,
                {"order_count": "1", "lifetime_value": "amount"},
                "latest_order_id",
                "id",
            ),
            tables.customers_current(warehouse, internal_name(name, "customers")),
        )

    def apply(self, order_changes: DataFrame, customer_changes: DataFrame) -> None:
        """Upsert a batch of changes and refresh the mart rows of the affected customers."""

        def update_mart(changed_totals: DataFrame) -> None:
            filter_affected = build_semi_join_filter(
                changed_totals.select("customer_id").union(
                    customer_changes.select("id")
                ),
                "customer_id",
            )
            expected_rows = _with_totals(
                filter_affected(stg_customers(self.customers.read())),
                self.orders.totals.read(filter_affected),
            )
            self.mart.upsert(
                compute_corrections(self.mart, expected_rows, filter_affected),
                unique=True,
            )

        self.mart.base.create_if_missing()
        self.customers.upsert(customer_changes)
        self.orders.apply(order_changes, update_mart)
