"""User analytics: funnels, retention, active users and shared IP addresses. Users are identified by `partition_key`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    date_add,
    date_diff,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    nullif,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from millrace.events import payload
from millrace.functions.times import SECOND, period_number
from millrace.operators.graph import connected_components
from millrace.operators.keyed import lookup_join
from millrace.operators.pruning import collect_distinct_dates
from millrace.storage.dated import DatePartitionedTable
from millrace.storage.scratch import checkpoint, kept
from millrace.storage.warehouse import Warehouse

FUNNEL_STAGES = ("login", "search", "view", "checkout")
_FUNNEL_BUCKET_DURATION = 10 * SECOND

# 2^14 registers give a standard error of about 0.8%.
_SKETCH_BITS = 14


def _filter_activity_events(events: DataFrame) -> DataFrame:
    return events.filter(
        payload.is_type(payload.ACTIVITY) & col("partition_key").isNotNull()
    )


def compute_funnel(events: DataFrame) -> DataFrame:
    """Count the users per date who reach each funnel stage in order, at strictly increasing timestamps.

    To avoid collecting a user's entire day of events, each ten-second bucket is reduced to a small state
    transition table that maps the stage reached before the bucket to the stage reached after it. Applying
    a day's transition tables in order gives the user's final stage.
    """
    actions = FUNNEL_STAGES[:-1]
    num_stages = len(FUNNEL_STAGES)
    stage = when(payload.is_type(payload.CHECKOUT), num_stages).when(
        payload.is_type(payload.ACTIVITY),
        array_position(lit(list(actions)), payload.get_value("action")).cast("int"),
    )
    # Break ties by descending stage so a user cannot advance twice at the same timestamp.
    sorted_events = sort_array(
        collect_set(struct("occurred_at", (-col("stage")).alias("minus_stage")))
    )

    def advance_stage(initial_stage: Column) -> Column:
        return aggregate(
            "moments",
            initial_stage,
            lambda acc, event: acc + (-event["minus_stage"] == acc + 1).cast("int"),
        )

    user_day_cols = ["event_date", "partition_key"]
    buckets = (
        events.withColumn("stage", stage)
        .filter((col("stage") > 0) & col("partition_key").isNotNull())
        .groupBy(
            *user_day_cols,
            period_number(col("occurred_at"), _FUNNEL_BUCKET_DURATION).alias("slice"),
        )
        .agg(sorted_events.alias("moments"))
        .withColumn(
            "leads_to", transform(lit(list(range(num_stages + 1))), advance_stage)
        )
    )
    sorted_buckets = sort_array(collect_list(struct("slice", "leads_to")))
    final_stage = aggregate(
        sorted_buckets, lit(0), lambda acc, bucket: get(bucket["leads_to"], acc)
    )
    return (
        buckets.groupBy(*user_day_cols)
        .agg(final_stage.alias("reached"))
        .filter(col("reached") > 0)
        .groupBy("event_date")
        .agg(
            *(
                count_if(col("reached") > i).alias(f"{name}_users")
                for i, name in enumerate(FUNNEL_STAGES)
            )
        )
    )


def retention(events: DataFrame) -> DataFrame:
    """Compute the fraction of each cohort active on each day, with cohorts defined by first activity date."""
    # In both windows, each partition has at most one row per date.
    active_days = (
        _filter_activity_events(events).select("partition_key", "event_date").distinct()
    )
    cohort_date = F.min("event_date").over(Window.partitionBy("partition_key"))
    return (
        active_days.withColumn("cohort_date", cohort_date)
        .groupBy(
            "cohort_date", date_diff("event_date", "cohort_date").alias("days_since")
        )
        .agg(count("*").alias("active_users"))
        .withColumn(
            "cohort_size", F.max("active_users").over(Window.partitionBy("cohort_date"))
        )
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )


def user_sketches_table(warehouse: Warehouse) -> DatePartitionedTable:
    return DatePartitionedTable(
        warehouse,
        "marts.daily_user_sketches",
        "event_date date, users binary",
        "event_date",
    )


def sketch_daily_users(events: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of active users per date. Unlike distinct counts, sketches can be merged."""
    # Hash the key first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("partition_key"), _SKETCH_BITS)
    return (
        _filter_activity_events(events).groupBy("event_date").agg(sketch.alias("users"))
    )


def store_daily_users(events: DataFrame, sketch_table: DatePartitionedTable) -> None:
    """Merge the events' users into the stored daily sketches without double-counting. Other dates are unchanged."""

    def merge_sketches(stored_sketches: DataFrame) -> DataFrame:
        return (
            stored_sketches.unionByName(new_sketches)
            .groupBy("event_date")
            .agg(hll_union_agg("users").alias("users"))
        )

    with kept(sketch_daily_users(events)) as new_sketches:
        sketch_table.rewrite(
            collect_distinct_dates(new_sketches, "event_date"), merge_sketches
        )


def active_users(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate active users from the sketches, for each date and for the trailing `window_days` ending on it."""
    daily_estimate = when(col("days_later") == 0, hll_sketch_estimate("users"))
    return (
        sketches.withColumn(
            "days_later", explode(sequence(lit(0), lit(window_days - 1)))
        )
        .groupBy(date_add("event_date", col("days_later")).alias("event_date"))
        .agg(
            F.max(daily_estimate).alias("daily_users"),
            hll_sketch_estimate(hll_union_agg("users")).alias("weekly_users"),
        )
        .dropna(subset="daily_users")
    )


def find_linked_user_groups(events: DataFrame) -> DataFrame:
    """Group users linked by shared IP addresses, directly or transitively.

    Each user is linked only to the minimum user key of each of their addresses. This yields the same
    connected components as linking all pairs, with only one edge per user and address.
    """
    address = nullif(payload.get_value("ip"), lit("")).alias("address")
    user_addresses = checkpoint(
        _filter_activity_events(events)
        .select(col("partition_key").alias("user_key"), address)
        .distinct()
    )
    users_with_address = user_addresses.dropna(subset="address")
    shared_addresses = (
        users_with_address.groupBy("address")
        .agg(F.min("user_key").alias("least_user"), count("*").alias("users"))
        .filter(col("users") > 1)
    )
    edges = lookup_join(
        users_with_address, shared_addresses, "address", "inner"
    ).select("user_key", "least_user")
    members = connected_components(edges).toDF("user_key", "group_key")
    non_root_counts = members.groupBy("group_key").count()
    users = (
        user_addresses.select("user_key")
        .distinct()
        .join(members, "user_key", "left")
        .withColumn("group_key", coalesce("group_key", "user_key"))
    )
    users_with_counts = lookup_join(users, non_root_counts, "group_key")
    return users_with_counts.select(
        "user_key", "group_key", (zeroifnull("count") + 1).alias("group_size")
    )
