"""CDC health checks: detect lost or replayed changes and measure capture lag."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, unix_millis, when

from millrace.cdc.decode import ChangeLog, to_mutations
from millrace.cdc.timeline import build_log_ordering, row_state
from millrace.functions.times import HOUR, truncate_to_period
from millrace.operators.quantiles import percentile, with_ranks
from millrace.operators.running import before, with_running_aggregates
from millrace.schemas import CHANGE_POSITION
from millrace.storage.scratch import checkpoint

_COUNTED_OPS = {"insert_count": "c", "update_count": "u", "delete_count": "d"}


def find_inconsistent_changes(changes: DataFrame, log: ChangeLog) -> DataFrame:
    """Return the changes that conflict with the row state produced by earlier changes in the log.

    'already_live' is an insert of an existing row, 'unknown_row' is an update or delete of a missing
    row, and 'stale_before' is an update or delete whose before image differs from the previous state.
    """
    mutations = checkpoint(
        to_mutations(changes, log, keep=["op", "before"]).drop("changed_at").distinct()
    )
    with_previous = with_running_aggregates(
        mutations,
        build_log_ordering(mutations),
        previous=before(F.max, row_state(*log.values)),
    )

    previous_row = col("previous.row")
    is_update_or_delete = col("op").isin("u", "d")
    has_before_image = is_update_or_delete & col("before.id").isNotNull()
    problem = (
        when((col("op") == "c") & previous_row.isNotNull(), "already_live")
        .when(is_update_or_delete & previous_row.isNull(), "unknown_row")
        .when(
            has_before_image & (previous_row != col("before").dropFields("id")),
            "stale_before",
        )
    )
    # Validate a primary key update against its old id only.
    candidates = with_previous.filter(
        ~has_before_image | (col("id") == col("before.id"))
    )
    return candidates.select(
        *CHANGE_POSITION, "id", "op", problem.alias("problem")
    ).dropna(subset="problem")


def compute_capture_lags(changes: DataFrame, log: ChangeLog) -> DataFrame:
    """Compute the commit-to-arrival lag per change, excluding snapshot reads and changes with no commit time."""
    committed_changes = changes.filter(
        (col("op") != "r") & col("committed_at").isNotNull()
    )
    return committed_changes.select(
        lit(log.table).alias("source_table"),
        *CHANGE_POSITION,
        "op",
        truncate_to_period(col("committed_at"), HOUR).alias("commit_hour"),
        (unix_millis("appended_at") - unix_millis("committed_at")).alias("lag_ms"),
    )


def aggregate_hourly_capture_lag(lags: DataFrame) -> DataFrame:
    """Aggregate `compute_capture_lags` output into change counts and exact lag statistics per table and hour."""
    group_cols = ["source_table", "commit_hour"]
    weight = col("changes")
    histogram = (
        lags.distinct()
        .groupBy(*group_cols, "lag_ms")
        .agg(
            count("*").alias("changes"),
            *(count_if(col("op") == op).alias(n) for n, op in _COUNTED_OPS.items()),
        )
    )
    return (
        with_ranks(histogram, group_cols, "lag_ms", weight)
        .groupBy(*group_cols)
        .agg(
            *(F.sum(name).alias(name) for name in _COUNTED_OPS),
            (F.sum(col("lag_ms").cast("double") * weight) / F.sum(weight)).alias(
                "avg_lag_ms"
            ),
            percentile("lag_ms", 95).alias("p95_lag_ms"),
            F.max("lag_ms").alias("max_lag_ms"),
        )
    )
