"""Parquet tables under a common root directory, registered in the Spark catalog.

Overwrites write a new version and then switch to it. Live files are never moved or deleted, so readers are isolated
from both failed and successful writes. `superseded_folders` lists the directories a retention job may delete.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.session import parallelism
from millrace.storage.catalog import Catalog
from millrace.storage.lease import sole_writer
from millrace.storage.paths import SharedPath
from millrace.storage.scratch import scratch_folder

# Commit marker: a version directory containing this file is complete and supersedes all lower-numbered siblings.
READY_MARKER = "_READY"


class MissingTableError(LookupError):
    """Raised when reading a table that has never been written."""


def internal_name(name: str, purpose: str) -> str:
    """Return the name of an auxiliary table in the `internal` database, which ad-hoc SQL cannot read."""
    return f"internal.{name.removeprefix('internal.').replace('.', '_')}_{purpose}"


class Warehouse:
    """The root directory of a set of tables. `buckets` applies to bucketed tables when they are (re)written."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        buckets: int | None = None,
        *,
        disposable: bool = False,
    ):
        self.spark = spark
        self.root = SharedPath(spark, root).absolute()
        self.buckets = buckets or parallelism(spark)
        self.catalog = Catalog(spark, self.root, disposable)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse for one run. A later warehouse may reuse its catalog names."""
        return cls(spark, str(scratch_folder(spark, "warehouse")), disposable=True)

    def progress(self, job_name: str) -> str:
        """Return the checkpoint location for a streaming job's offsets and state."""
        return str(self.root / "_progress" / job_name)

    def superseded_folders(self) -> list[str]:
        """List superseded table and date partition versions, which can be deleted once their readers finish."""
        committed = [
            marker.parent
            for marker in self.root.glob(
                f"*/*/{{v*,v*/_recent/v*,*=*/*}}/{READY_MARKER}"
            )
        ]
        latest = {str(folder.parent): folder for folder in committed}.values()
        return [
            str(other)
            for folder in latest
            for other in folder.parent.glob("[!_]*")
            if other.name < folder.name
        ]


@dataclass
class BaseTable:
    """A named warehouse table whose schema is defined by `ddl`."""

    warehouse: Warehouse
    name: str
    ddl: str

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    @property
    def folder(self) -> SharedPath:
        return self.warehouse.root / self.name.replace(".", "/")

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *(
                f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self.schema
            )
        )

    def _missing(self) -> MissingTableError:
        return MissingTableError(
            f"{self.name} has not been written to {self.warehouse.root} yet"
        )


@dataclass
class Table(BaseTable):
    """A versioned table. Filters on a `sorted_by` column skip most Parquet pages."""

    bucketed_by: Sequence[str] = ()
    sorted_by: Sequence[str] = ()
    location: SharedPath | None = None

    @property
    def folder(self) -> SharedPath:
        return self.location or super().folder

    def current_version(self) -> SharedPath | None:
        marker = self.folder.last(f"v*/{READY_MARKER}")
        return marker and marker.parent

    def exists(self) -> bool:
        return self.current_version() is not None

    def has_files(self) -> bool:
        version = self.current_version()
        return bool(version and version.last("[!_.]*"))

    def open(self) -> SharedPath:
        """Register the current version in the catalog and return its directory."""
        if (version := self.current_version()) is None:
            raise self._missing()
        self.warehouse.catalog.publish_table(
            self.name, self._definition(version), version
        )
        return version

    def create_if_missing(self) -> SharedPath:
        if not self.exists():
            (self._next_version() / READY_MARKER).touch()
        return self.open()

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later appends and overwrites."""
        version = self.open()
        if self.bucketed_by:
            return self.warehouse.catalog.read_table(
                self.name, self._definition(version), version
            )
        return self.spark.read.schema(self.schema).parquet(str(version))

    def append(self, df: DataFrame) -> None:
        with sole_writer(self.folder):
            version = self.create_if_missing()
            if (uncommitted_dir := version / "_temporary").exists():
                # Hadoop would otherwise commit a killed writer's leftover files along with the next append.
                uncommitted_dir.rename(version / f"_abandoned-{uuid.uuid4().hex}")
            self._write(df, version)
            self.warehouse.catalog.note_change(self.name)

    def replace(self, df: DataFrame | None) -> None:
        """Atomically overwrite the table, or truncate it if `df` is None. `df` may be derived from this table."""
        with sole_writer(self.folder):
            version = self._next_version()
            if df is not None:
                self._write(df, version)
            (version / READY_MARKER).touch()
            self.open()

    def _next_version(self) -> SharedPath:
        latest = self.folder.last("v*")
        version_number = int(latest.name[1:].partition("-")[0]) + 1 if latest else 1
        return (
            self.folder
            / f"v{version_number:08d}-b{self.warehouse.buckets if self.bucketed_by else 0}"
        )

    def _definition(self, version: SharedPath) -> str:
        if not self.bucketed_by:
            return f"({self.ddl}) USING parquet"
        sort_spec = f"SORTED BY ({', '.join(self.sorted_by)})" if self.sorted_by else ""
        bucket_spec = f"CLUSTERED BY ({', '.join(self.bucketed_by)}) {sort_spec} INTO {_bucket_count(version)} BUCKETS"
        return f"({self.ddl}) USING parquet {bucket_spec}"

    def _write(self, df: DataFrame, version: SharedPath) -> None:
        df = self._conformed(df)
        catalog = self.warehouse.catalog
        if self.bucketed_by:
            # Spark only supports bucketed writes through the catalog.
            with catalog.private_name(
                internal_name(self.name, "writing"), self._definition(version), version
            ) as name:
                df.repartition(
                    _bucket_count(version), *self.bucketed_by
                ).write.insertInto(name)
        else:
            df = df.sortWithinPartitions(*self.sorted_by) if self.sorted_by else df
            df.write.mode("append").parquet(str(version))


def _bucket_count(version: SharedPath) -> int:
    return int(version.name.rpartition("-b")[2])
