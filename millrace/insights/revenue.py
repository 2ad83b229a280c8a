"""Checkout revenue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    when,
    zeroifnull,
)

from millrace.events import payload


def compute_revenue_rollup(events: DataFrame) -> DataFrame:
    """Roll up revenue and buyers by currency, day and producer. Subtotals never sum across currencies."""
    checkouts = events.filter(payload.is_type(payload.CHECKOUT)).select(
        payload.get_value("currency").alias("currency"),
        "event_date",
        "producer",
        payload.checkout_amount().alias("amount"),
        payload.get_value("customer_id").alias("buyer"),
    )
    group_cols = ["currency", "event_date", "producer"]
    grain = when(grouping("event_date") == 1, "currency").when(
        grouping("producer") == 1, "day"
    )
    totals = checkouts.groupingSets(
        [group_cols[:1], group_cols[:2], group_cols], *group_cols
    ).agg(
        grain.otherwise("producer").alias("grain"),
        count("*").alias("checkout_count"),
        count_if(col("amount").isNull()).alias("unreadable_count"),
        zeroifnull(F.sum("amount")).alias("revenue"),
        count_distinct("buyer").alias("buyer_count"),
    )
    return totals.select("grain", *totals.drop("grain").columns)
