"""Merge-on-read tables with one current row per key, backed by two plain tables.

The *base* table has one row per key, and upserts append to the *recent* table. Write cost therefore scales with batch
size, and full, partial or out-of-order replays are idempotent. Deleted keys keep a tombstone so that a replayed change
cannot restore them. Reads never apply a window to the full base table, so filters are pushed down to its files.
"""

import dataclasses
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from millrace.operators.keyed import latest_per_key
from millrace.storage.lease import sole_writer
from millrace.storage.warehouse import BaseTable, Table, internal_name

# Compaction thresholds: `tidy` runs once there are this many recent files per bucket, and rewrites the base
# table only when the recent table reaches this fraction of its size.
TIDY_AFTER_FILES = 32
TIDY_BASE_SHARE = 0.1

# Resolve the recent table first. If it is then compacted into a newer base, its rows are only harmless duplicates.
_LATEST_ROWS_SQL = """
WITH recent AS (SELECT * FROM {recent}), base AS (SELECT * FROM {base}), rivals AS (
    SELECT *, false AS in_base FROM recent
    UNION ALL SELECT {rank_only}, true FROM base LEFT SEMI JOIN recent ON {same_key}
)
SELECT * FROM base LEFT ANTI JOIN recent ON {same_key} AND struct({recent_rank}) > struct({base_rank})
UNION ALL SELECT * EXCEPT (in_base, place) FROM (
    SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {newest_first}, in_base DESC) AS place FROM rivals
) WHERE place = 1 AND NOT in_base
"""

Scope = Callable[[DataFrame], DataFrame]


def everything(rows: DataFrame) -> DataFrame:
    return rows


@dataclasses.dataclass
class KeyedTable(BaseTable):
    """A table whose current row for each `key` is the one with the highest `order` values.

    Ties are broken by the highest `revision`, so a correction supersedes the row it corrects but not
    the next source change. Columns in `hidden` are stored but not exposed to readers. Bucketing by key
    avoids a shuffle on read and lets a key lookup scan a single bucket. Only unbucketed tables may
    have nulls in their key columns.
    """

    key: Sequence[str]
    order: Sequence[str] = ()
    _: dataclasses.KW_ONLY
    hidden: Sequence[str] = ()
    bucketed: bool = True
    sorted_by: Sequence[str] = ()

    def __post_init__(self) -> None:
        ddl = f"{self.ddl}, revision int, deleted boolean"
        bucket_cols = self.key if self.bucketed else ()
        self.base = Table(
            self.warehouse,
            internal_name(self.name, "base"),
            ddl,
            bucket_cols,
            self.sorted_by,
        )
        self.columns = [name for name in self.schema.names if name not in self.hidden]
        self.rank = [*self.order, "revision"]

    @property
    def recent(self) -> Table:
        """The table of recent upserts, stored under the base's current version so that a new version replaces both."""
        if (version := self.base.current_version()) is None:
            raise self._missing()
        return dataclasses.replace(
            self.base,
            name=internal_name(self.name, "recent"),
            location=version / "_recent",
        )

    def exists(self) -> bool:
        return self.base.exists()

    def open(self) -> None:
        """Register the table in the catalog for SQL readers."""
        recent, source = self.recent, self.base.name
        self.base.open()
        if recent.exists():
            recent.open()
            source = f"({self._latest_rows(self.base.name, recent.name)})"
        query = f"SELECT {', '.join(self.columns)} FROM {source} WHERE NOT deleted"
        self.warehouse.catalog.publish_view(self.name, query)

    def create_if_missing(self) -> None:
        self.base.create_if_missing()
        self.open()

    def state(self, scope: Scope = everything) -> DataFrame:
        """Return the latest row for each key, including tombstones. `scope` may filter on key columns only."""
        if not (recent := self.recent).exists():
            return scope(self.base.read())
        query = self._latest_rows("{base}", "{recent}")
        return self.spark.sql(
            query, recent=scope(recent.read()), base=scope(self.base.read())
        )

    def read(self, scope: Scope = everything) -> DataFrame:
        """Read a snapshot of the current rows, unaffected by later upserts or overwrites."""
        return self.state(scope).filter(~col("deleted")).select(*self.columns)

    def upsert(self, rows: DataFrame, *, unique: bool = False) -> None:
        """Insert or replace rows by key. A row whose `deleted` column is true deletes its key.

        Set `unique` only if `rows` has no duplicate keys; it skips deduplication and avoids a shuffle.
        """
        rows = self.as_stored(rows)
        with sole_writer(self.folder):
            write = self.recent.append if self.base.has_files() else self.base.replace
            write(rows if unique else latest_per_key(rows, self.key, self.rank))
            self.open()

    def replace(self, rows: DataFrame) -> None:
        """Atomically overwrite the table with `rows`, which must have unique keys."""
        with sole_writer(self.folder):
            self.base.replace(self.as_stored(rows))
            self.open()

    def tidy(self) -> None:
        """Compact accumulated upserts to keep reads fast, without rewriting a large base table for a few rows."""
        recent = self.recent
        if (
            not recent.exists()
            or (usage := recent.open().usage()).files
            < TIDY_AFTER_FILES * self.warehouse.buckets
        ):
            return
        with sole_writer(self.folder):
            if usage.size >= TIDY_BASE_SHARE * (
                self.base.open().usage().size - recent.folder.usage().size
            ):
                self.replace(self.state())
            else:
                recent.replace(latest_per_key(recent.read(), self.key, self.rank))

    def as_stored(self, rows: DataFrame) -> DataFrame:
        """Select exactly the stored columns, filling in defaults for missing hidden and metadata columns."""
        defaults = dict.fromkeys(self.hidden, "NULL") | {
            "revision": "0",
            "deleted": "false",
        }
        columns = rows.columns
        return rows.selectExpr(
            *(
                c if c in columns else f"{defaults[c]} AS {c}"
                for c in self.base.schema.names
            )
        )

    def _latest_rows(self, base: str, recent: str) -> str:
        equality_op = "=" if self.bucketed else "<=>"
        return _LATEST_ROWS_SQL.format(
            base=base,
            recent=recent,
            key=", ".join(self.key),
            same_key=" AND ".join(
                f"base.{name} {equality_op} recent.{name}" for name in self.key
            ),
            rank_only=", ".join(
                c if c in (*self.key, *self.rank) else "NULL"
                for c in self.base.schema.names
            ),
            base_rank=", ".join(f"base.{name}" for name in self.rank),
            recent_rank=", ".join(f"recent.{name}" for name in self.rank),
            newest_first=", ".join(f"{name} DESC" for name in self.rank),
        )
