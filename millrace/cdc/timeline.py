"""Temporal queries over the change log: version history, status transitions, daily balances and as-of joins."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    greatest,
    inline,
    lead,
    lit,
    struct,
    when,
    zeroifnull,
)

from millrace.cdc.decode import ChangeLog, deduplicate_changes
from millrace.functions.times import MINUTE, period_number, utc_date
from millrace.operators.keyed import latest_per_key
from millrace.operators.running import (
    Ordering,
    after,
    before,
    offset_block,
    with_running_aggregates,
)
from millrace.schemas import CHANGE_POSITION
from millrace.storage.scratch import checkpoint


def row_state(*value_cols: str) -> Column:
    """Pack a mutation into a struct that sorts by log position. Its `row` field is null for a delete."""
    return struct(
        *CHANGE_POSITION, when(~col("deleted"), struct(*value_cols)).alias("row")
    )


def build_log_ordering(df: DataFrame) -> Ordering:
    return Ordering(["id"], CHANGE_POSITION, offset_block()).fitted_to(df)


def build_version_history(mutations: DataFrame, log: ChangeLog) -> DataFrame:
    """Build an SCD Type 2 history with one row per period in which an id's values were unchanged.

    Validity periods use the change timestamps as logged, even when those are out of order.
    """
    mutations = checkpoint(mutations.distinct())
    ordering = build_log_ordering(mutations)
    state = row_state(*log.values)
    state_changes = (
        with_running_aggregates(mutations, ordering, previous=before(F.max, state))
        .filter(~state["row"].eqNullSafe(col("previous.row")))
        .drop("previous")
    )
    versions = with_running_aggregates(
        state_changes,
        ordering,
        earlier_versions=before(F.sum, (~col("deleted")).cast("int")),
        ending=after(F.min, struct(*CHANGE_POSITION, "changed_at")),
    )
    return versions.filter(~col("deleted")).select(
        "id",
        (zeroifnull("earlier_versions") + 1).cast("int").alias("version_no"),
        *log.values,
        col("changed_at").alias("valid_from"),
        col("ending.changed_at").alias("valid_to"),
        col("ending").isNull().alias("is_current"),
    )


def count_status_transitions(changes: DataFrame) -> DataFrame:
    """Count the updates that changed a row's status, grouped by old and new status."""
    transitions = deduplicate_changes(
        changes.filter((col("op") == "u") & col("before.id").isNotNull())
        .select(
            *CHANGE_POSITION,
            "after.id",
            col("before.status").alias("from_status"),
            col("after.status").alias("to_status"),
        )
        .filter(~col("from_status").eqNullSafe(col("to_status")))
    )
    from_status_total = F.sum("change_count").over(Window.partitionBy("from_status"))
    return (
        transitions.groupBy("from_status", "to_status")
        .agg(
            count("*").alias("change_count"), count_distinct("id").alias("order_count")
        )
        .withColumn("from_share", col("change_count") / from_status_total)
    )


def compute_daily_balance(order_mutations: DataFrame) -> DataFrame:
    """Compute the end-of-day order count and total amount per status for each date with changes.

    To avoid replaying the log for every date, each order emits deltas on the dates its state changes,
    and balances are running sums of those deltas. Each window partition has at most one row per date.
    """
    dated_mutations = order_mutations.withColumn(
        "balance_date", utc_date(col("changed_at"))
    )
    prior_dates_window = (
        Window.partitionBy("id")
        .orderBy("balance_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_states = (
        latest_per_key(dated_mutations, ["id", "balance_date"], CHANGE_POSITION)
        .select("id", "balance_date", row_state("status", "amount").alias("latest"))
        .withColumn("opening", F.max("latest").over(prior_dates_window))
    )

    def to_delta(state: Column, sign: int) -> Column:
        return struct(
            state["row"].alias("row"),
            when(state["row"].isNotNull(), sign).otherwise(0).alias("sign"),
        )

    deltas = array(
        to_delta(col("opening"), -1), to_delta(greatest("opening", "latest"), 1)
    )
    daily_deltas = checkpoint(
        daily_states.select("balance_date", inline(deltas))
        .groupBy("balance_date", "row.status")
        .agg(
            F.sum("sign").alias("orders"),
            F.sum(col("row.amount") * col("sign")).alias("money"),
        )
    )

    # Forward-fill each balance over the dates in `calendar` until the next delta for its status.
    status_window = Window.partitionBy("status").orderBy("balance_date")
    balances = daily_deltas.select(
        "status",
        col("balance_date").alias("since"),
        lead("balance_date").over(status_window).alias("until"),
        F.sum("orders").over(status_window).alias("order_count"),
        zeroifnull(F.sum("money").over(status_window))
        .cast("decimal(22,2)")
        .alias("total_amount"),
    )
    valid_from = col("since")
    valid_to = col("until")
    effective_dates = F.filter(
        "calendar",
        lambda date: (date >= valid_from) & (valid_to.isNull() | (date < valid_to)),
    )
    return (
        balances.filter(col("order_count") > 0)
        .withColumn(
            "calendar", daily_deltas.select(collect_set("balance_date")).scalar()
        )
        .select(
            explode(effective_dates).alias("balance_date"),
            "status",
            "order_count",
            "total_amount",
        )
    )


def with_customer_at_creation(
    orders: DataFrame, customer_mutations: DataFrame
) -> DataFrame:
    """Enrich each order with its customer's logged state as of the order's creation time.

    This as-of join is implemented as a union: orders and changes form one timeline per customer,
    over which the latest change is forward-filled.
    """
    changes = latest_per_key(
        customer_mutations, ["id", "changed_at"], CHANGE_POSITION
    ).select(
        col("id").alias("customer_id"),
        col("changed_at").alias("at"),
        lit(False).alias("is_order"),
        row_state("status", "email").alias("change"),
    )
    order_events = orders.select(
        "customer_id",
        col("created_at").alias("at"),
        lit(True).alias("is_order"),
        col("id").alias("order_id"),
    )
    ordering = Ordering(
        ["customer_id"], ["at", "is_order"], period_number(col("at"), 10 * MINUTE)
    )
    timeline = order_events.unionByName(changes, allowMissingColumns=True)
    change = col("change")
    customer_state = (
        when(change.isNull(), "unknown")
        .when(change["row"].isNull(), "deleted")
        .otherwise("live")
    )
    return (
        with_running_aggregates(timeline, ordering, change=before(F.max, change))
        .filter("is_order")
        .select(
            "order_id",
            "customer_id",
            col("at").alias("created_at"),
            customer_state.alias("customer_state"),
            col("change.row.status").alias("customer_status"),
            "change.row.email",
        )
    )
