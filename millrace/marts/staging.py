"""Staging models. Each is defined once and can be applied to a DataFrame or published as a view."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from millrace.storage.keyed import KeyedTable


@dataclass(frozen=True)
class StagingModel:
    name: str
    columns: Sequence[str]
    condition: str = "true"

    def __call__(self, source: DataFrame) -> DataFrame:
        return source.filter(self.condition).selectExpr(*self.columns)

    def publish(self, source: KeyedTable) -> DataFrame:
        """Create or replace the model's view in `analytics`, and return it."""
        source.open()
        view_name = f"analytics.{self.name}"
        query = f"SELECT {', '.join(self.columns)} FROM {source.name} WHERE {self.condition}"
        source.warehouse.catalog.publish_view(view_name, query)
        return source.warehouse.spark.table(view_name)


stg_events = StagingModel(
    "stg_events",
    [
        "*",
        "(ingested_at - occurred_at) DIV INTERVAL 1 MILLISECOND AS producer_latency_ms",
    ],
    "event_id IS NOT NULL AND occurred_at IS NOT NULL",
)
stg_orders = StagingModel(
    "stg_orders", ["id AS order_id", "customer_id", "status AS order_status", "amount"]
)
stg_customers = StagingModel(
    "stg_customers",
    ["id AS customer_id", "email", "full_name", "status AS customer_status"],
)
