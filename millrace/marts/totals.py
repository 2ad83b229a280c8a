"""Incremental aggregation over a keyed table, with cost proportional to the changes rather than the group sizes.

Sums are updated by the delta between each changed row and the stored row it replaces. A maximum cannot be retracted
that way, so when a group's maximum is removed, it is recomputed from the group's stored rows.

Applying a delta is not idempotent, so each batch's final values are first saved together in a write-ahead table and
then upserted. A writer that finds pending results replays those idempotent upserts before doing anything else.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, zeroifnull

from millrace.operators.keyed import latest_per_key
from millrace.operators.pruning import build_semi_join_filter
from millrace.storage.keyed import KeyedTable
from millrace.storage.lease import sole_writer
from millrace.storage.scratch import kept
from millrace.storage.warehouse import Table, internal_name


@dataclass(frozen=True)
class IncrementalTotals:
    """Maintains per-group aggregates in `totals` over the non-deleted rows of `members`.

    `sums` maps columns of `totals` to the SQL expressions to sum; the first must be the row count. `greatest` names
    the column that stores the maximum of `greatest_of`. `derived` maps computed columns to SQL over the other columns.
    `members` should be bucketed by its single-column key and sorted by the first grouping column. Rows with a null in
    that grouping column are excluded from the aggregates.
    """

    members: KeyedTable
    totals: KeyedTable
    sums: Mapping[str, str]
    greatest: str
    greatest_of: str
    derived: Mapping[str, str] = field(default_factory=dict)

    @cached_property
    def pending(self) -> Table:
        """Write-ahead table that holds a batch's results until they are upserted into both tables."""
        ddl = f"member {self.members.base.schema.simpleString()}, total {self.totals.base.schema.simpleString()}"
        return Table(
            self.totals.warehouse, internal_name(self.totals.name, "pending"), ddl
        )

    def rebuild(self, df: DataFrame) -> None:
        """Fully refresh both tables from member rows, which must have unique keys."""
        with sole_writer(self.totals.folder):
            self.pending.replace(None)
            self.members.replace(df)
            totals = self._differences(self._counted(self.members.state(), 1))
            self.totals.replace(
                self._with_derived(totals.withColumnRenamed("entered", self.greatest))
            )

    def apply(
        self,
        batch: DataFrame,
        on_update: Callable[[DataFrame], None] = lambda totals: None,
    ) -> None:
        """Upsert a batch into `members`, update the totals, and call `on_update` with those that changed.

        Rows may be duplicated or out of order. The batch is read once, so it does not need to be cached.
        """
        (key,) = self.members.key
        with sole_writer(self.totals.folder):
            for table in (self.members, self.totals):
                table.base.create_if_missing()
            if self.pending.has_files():
                self._carry_out(
                    self.pending.read().dropna(subset="member").select("member.*"),
                    on_update,
                )
            # Opening a table invalidates the caches that depend on it, so open it before caching anything below.
            stored_members = self.members.state()
            with (
                kept(
                    latest_per_key(
                        self.members.as_stored(batch), [key], self.members.rank
                    )
                ) as incoming,
                kept(self._changes(incoming)) as changes,
                kept(self._moved_totals(changes)) as new_totals,
            ):
                totals = self.totals.as_stored(
                    self._with_derived(
                        self._with_greatest(new_totals, changes, stored_members)
                    )
                )
                members = changes.select(col("new").alias("member"))
                self.pending.replace(
                    members.unionByName(totals.select(struct("*").alias("total")), True)
                )
                # Select the join key itself so Spark knows the rows are already partitioned to match the buckets.
                self._carry_out(
                    changes.select(
                        key, *(f"new.{name}" for name in incoming.drop(key).columns)
                    ),
                    on_update,
                )

    def _changes(self, incoming: DataFrame) -> DataFrame:
        """Return inserts and higher-ranked updates as `new`, with the stored row they replace, if any, as `old`."""
        (key,) = self.members.key
        stored = self.members.state(build_semi_join_filter(incoming, key, unique=True))
        return (
            incoming.select(key, struct("*").alias("new"))
            .join(stored.select(key, struct("*").alias("old")), key, "left")
            .filter(col("old").isNull() | (self._rank("new") > self._rank("old")))
        )

    def _carry_out(
        self, members: DataFrame, on_update: Callable[[DataFrame], None]
    ) -> None:
        # Filter on a field of `total` so Parquet can skip member rows; a filter on the struct is not pushed down.
        totals = (
            self.pending.read().filter("total.revision IS NOT NULL").select("total.*")
        )
        self.members.upsert(members, unique=True)
        self.totals.upsert(totals, unique=True)
        on_update(totals)
        self.pending.replace(None)

    def _rank(self, struct_name: str) -> Column:
        return struct(*(f"{struct_name}.{name}" for name in self.members.rank))

    def _counted(self, members: DataFrame, sign: Column | int) -> DataFrame:
        return (
            members.filter("NOT deleted")
            .dropna(subset=self.totals.key[0])
            .withColumn("sign", lit(sign))
        )

    def _differences(self, signed_rows: DataFrame) -> DataFrame:
        """Compute each group's sum deltas and its maximum added (`entered`) and retracted (`left`) values."""
        return signed_rows.groupBy(*self.totals.key).agg(
            *(
                F.expr(f"sum(sign * coalesce({expr}, 0))").alias(name)
                for name, expr in self.sums.items()
            ),
            F.max(when(col("sign") > 0, col(self.greatest_of))).alias("entered"),
            F.max(when(col("sign") < 0, col(self.greatest_of))).alias("left"),
        )

    def _beside(self, left: DataFrame, right: DataFrame, struct_name: str) -> DataFrame:
        """Null-safe left join on the group key, adding the matching row of `right` as a struct."""
        join_condition = [
            col(column).eqNullSafe(col(f"{struct_name}.{column}"))
            for column in self.totals.key
        ]
        return left.join(
            right.select(struct("*").alias(struct_name)), join_condition, "left"
        )

    def _moved_totals(self, changes: DataFrame) -> DataFrame:
        """Return updated totals for the affected groups. `in_doubt` flags a maximum that must be recomputed."""
        row_images = changes.unpivot([], ["new", "old"], "_side", "member").select(
            "_side", "member.*"
        )
        signed_rows = self._counted(
            row_images, when(col("_side") == "new", 1).otherwise(-1)
        )
        old_totals = self.totals.state(
            build_semi_join_filter(signed_rows, self.totals.key[0])
        )
        old_max = col("before")[self.greatest]
        needs_recompute = _is_true(col("left") == old_max) & ~_is_true(
            col("entered") >= old_max
        )
        new_totals = self._beside(
            self._differences(signed_rows), old_totals, "before"
        ).select(
            *self.totals.key,
            *(
                (col(name) + zeroifnull(f"before.{name}")).alias(name)
                for name in self.sums
            ),
            F.greatest("entered", when(~needs_recompute, old_max)).alias(self.greatest),
            (zeroifnull("before.revision") + 1).alias("revision"),
            needs_recompute.alias("in_doubt"),
        )
        return new_totals.withColumn("deleted", col(next(iter(self.sums))) == 0)

    def _with_greatest(
        self, new_totals: DataFrame, changes: DataFrame, stored_members: DataFrame
    ) -> DataFrame:
        groups_to_recompute = new_totals.filter("in_doubt AND NOT deleted")
        # If no group needs recomputing, the filter is false and Spark optimises away the scan and both joins.
        candidates = build_semi_join_filter(groups_to_recompute, self.totals.key[0])(
            stored_members.filter("NOT deleted")
        )
        unchanged = candidates.join(changes, list(self.members.key), "left_anti")
        maxima = unchanged.groupBy(*self.totals.key).agg(
            F.max(self.greatest_of).alias("value")
        )
        return self._beside(new_totals, maxima, "found").withColumn(
            self.greatest, F.greatest(self.greatest, "found.value")
        )

    def _with_derived(self, totals: DataFrame) -> DataFrame:
        return totals.select(
            "*", *(F.expr(expr).alias(name) for name, expr in self.derived.items())
        )


def _is_true(condition: Column) -> Column:
    return condition.eqNullSafe(True)
