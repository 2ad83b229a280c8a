"""Register a warehouse's tables and views in the Spark catalog.

Each entry's comment records the owning warehouse and a hash of its definition. Republishing an unchanged entry
therefore costs only a lookup, and tables with another owner are never modified.
"""

import hashlib
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from millrace.session import temporary_settings
from millrace.storage.paths import SharedPath

_SCRATCH_OWNER = "Millrace scratch warehouse"
_LOCK = threading.RLock()


def digest(value: object) -> str:
    return hashlib.sha256(str(value).encode()).hexdigest()[:12]


def _quoted(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Catalog:
    """Catalog entries for the warehouse at `root`. If it is `disposable`, any warehouse may overwrite them."""

    spark: SparkSession
    root: SharedPath
    disposable: bool

    def publish_table(self, name: str, definition: str, location: SharedPath) -> None:
        """Register an external table at `location`. Dropping or relocating the table does not affect its files."""
        comment_prefix = f"{self._owner}; {digest(definition)}"
        comment = f"{comment_prefix}-{digest(location)}"
        with _LOCK:
            existing_comment = self._claim(name)
            if existing_comment == comment:
                return
            if existing_comment and existing_comment.startswith(comment_prefix):
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION {_quoted(location)}")
                self._set(name, "comment", comment)
                return
            if existing_comment:
                self.spark.sql(f"DROP TABLE {name}")
            # Discover partitions from the directory layout so that the catalog can never be out of sync.
            with temporary_settings(
                self.spark, {"spark.sql.hive.manageFilesourcePartitions": "false"}
            ):
                table_clauses = (
                    f"LOCATION {_quoted(location)} COMMENT {_quoted(comment)}"
                )
                self.spark.sql(f"CREATE TABLE {name} {definition} {table_clauses}")

    def publish_view(self, name: str, query: str) -> None:
        comment = f"{self._owner}; {digest(query)}"
        with _LOCK:
            if self._claim(name) != comment:
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW {name} COMMENT {_quoted(comment)} AS {query}"
                )

    def read_table(self, name: str, definition: str, location: SharedPath) -> DataFrame:
        """Read the files currently at `location` through the catalog so that Spark has their bucketing metadata."""
        with _LOCK:
            self.publish_table(name, definition, location)
            df = self.spark.table(name)
            # Refresh the file listing for `df` and prevent the session from reusing it for other reads.
            self.spark.catalog.refreshTable(name)
        return df

    @contextmanager
    def private_name(
        self, name: str, definition: str, location: SharedPath
    ) -> Iterator[str]:
        """Register a staging table, unused by readers, for the duration of a write and yield its name."""
        staging_name = f"{name}_{digest(self.root)}"
        location.make_folder()
        self.publish_table(staging_name, definition, location)
        try:
            yield staging_name
        finally:
            self.spark.sql(f"DROP TABLE {staging_name}")

    def note_change(self, name: str) -> None:
        """Invalidate the cached file listing so that SQL readers reload it lazily. REFRESH would reload it eagerly."""
        self._set(name, "changed_at", datetime.now(UTC))

    @property
    def _owner(self) -> str:
        return (
            _SCRATCH_OWNER if self.disposable else f"Millrace warehouse at {self.root}"
        )

    def _set(self, name: str, key: str, value: object) -> None:
        self.spark.sql(
            f"ALTER TABLE {name} SET TBLPROPERTIES ('{key}' = {_quoted(value)})"
        )

    def _claim(self, name: str) -> str | None:
        """Verify that this warehouse may publish `name`. Return the entry's comment, or None if it does not exist."""
        if not self.spark.catalog.tableExists(name):
            database = name.partition(".")[0]
            if not self.spark.catalog.databaseExists(database):
                self.spark.sql(
                    f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quoted(self.root / database)}"
                )
            return None
        comment = self.spark.catalog.getTable(name).description or ""
        if comment.rpartition(";")[0] not in (self._owner, _SCRATCH_OWNER):
            raise RuntimeError(
                f"{name} exists in the catalog and does not belong to {self.root}"
            )
        return comment
