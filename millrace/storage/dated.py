"""Date-partitioned tables that support overwriting individual partitions during concurrent appends.

Every write goes to a staging directory, and a single rename commits each date as a numbered `part` of its partition.
Appends use multiples of `_STEP` as part numbers. An overwrite uses the number after the last part it replaces, so it
sorts before any concurrent appends and does not supersede them.
"""

import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from millrace.storage.lease import sole_writer
from millrace.storage.paths import SharedPath
from millrace.storage.warehouse import READY_MARKER, BaseTable, internal_name

_STEP = 1_000_000

DatePredicate = Callable[[date], bool]


def _value(partition_dir: SharedPath) -> str:
    return partition_dir.name.partition("=")[2]


@dataclass
class DatePartitionedTable(BaseTable):
    date_column: str

    def exists(self) -> bool:
        return self.folder.exists()

    def open(self) -> None:
        """Register the table in the catalog as a view over its active parts."""
        catalog = self.warehouse.catalog
        parts = internal_name(self.name, "parts")
        definition = f"({self.ddl}, part bigint) USING parquet PARTITIONED BY ({self.date_column}, part)"
        catalog.publish_table(parts, definition, self.folder)
        catalog.note_change(parts)
        catalog.publish_view(
            self.name,
            f"SELECT {', '.join(self.schema.names)} FROM {parts} WHERE {self._counts()}",
        )

    def create_if_missing(self) -> None:
        self.folder.make_folder()
        self.open()

    def read(self, date_filter: DatePredicate | None = None) -> DataFrame:
        """Read a snapshot unaffected by later writes. `date_filter` prunes partitions before files are listed."""
        return self._load("parquet", self.ddl, date_filter).select(*self.schema.names)

    def files(self) -> DataFrame:
        """Return the `path`, `length` and date of each active file, using only the directory listing."""
        file_ddl = f"path string, modificationTime timestamp, length bigint, content binary, {self.date_column} date"
        return self._load("binaryFile", file_ddl, None).select(
            "path", "length", self.date_column
        )

    def append(self, df: DataFrame) -> None:
        """Append rows as roughly one file per date, splitting large dates by the advisory partition size."""
        with sole_writer(self.folder), self._drafted(
            df.hint("rebalance", self.date_column)
        ) as staging_dir:
            if (counter_file := self.folder.last("_appends/*")) is None:
                (counter_file := self.folder / "_appends/0").touch()
            sequence_number = int(counter_file.name) + 1
            counter_file.rename(counter_file.parent / str(sequence_number))
            for staged_partition in staging_dir.glob("*=*"):
                staged_partition.rename(
                    self._part(_value(staged_partition), sequence_number * _STEP)
                )
            self.open()

    def rewrite(
        self, dates: Collection[date], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply `transform` to the rows for `dates` and overwrite those partitions, each one atomically."""
        with sole_writer(self.folder / "_rewrites"):
            last_parts = {
                day.isoformat(): self.folder.last(f"{self.date_column}={day}/part=*")
                for day in dates
            }
            max_part_numbers = {
                day: int(_value(part)) if part else 0
                for day, part in last_parts.items()
            }
            df = self._load("parquet", self.ddl, dates.__contains__).filter(
                f"part <= {self._by_date(max_part_numbers)}"
            )
            with self._drafted(transform(df.select(*self.schema.names))) as staging_dir:
                for day, part_number in max_part_numbers.items():
                    staged_partition = staging_dir / f"{self.date_column}={day}"
                    (staged_partition / READY_MARKER).touch()
                    staged_partition.rename(self._part(day, part_number + 1))
            self.open()

    def _part(self, day: str, part_number: int) -> SharedPath:
        return self.folder / f"{self.date_column}={day}" / f"part={part_number:018d}"

    @contextmanager
    def _drafted(self, df: DataFrame) -> Iterator[SharedPath]:
        staging_dir = self.folder / "_drafts" / uuid.uuid4().hex
        staging_dir.make_temporary(folder=True)
        self._conformed(df).write.mode("append").partitionBy(self.date_column).parquet(
            str(staging_dir)
        )
        yield staging_dir
        staging_dir.remove_temporary()

    def _by_date(self, part_numbers: Mapping[str, int]) -> str:
        cases = "".join(
            f"WHEN {self.date_column} = DATE '{day}' THEN {number} "
            for day, number in part_numbers.items()
        )
        return f"CASE {cases}ELSE 0 END" if cases else "0"

    def _counts(self) -> str:
        """Build a SQL predicate for the active parts: each date's latest overwrite and any subsequent appends."""
        overwrite_parts = [
            marker.parent for marker in self.folder.glob(f"*=*/*/{READY_MARKER}")
        ]
        latest_overwrite = self._by_date(
            {_value(part.parent): int(_value(part)) for part in overwrite_parts}
        )
        return f"if(part % {_STEP} = 0, part > {latest_overwrite}, part = {latest_overwrite})"

    def _load(
        self, file_format: str, ddl: str, date_filter: DatePredicate | None
    ) -> DataFrame:
        if not self.exists():
            raise self._missing()
        active_parts_filter = self._counts()
        paths = [self.folder]
        if date_filter:
            paths = [
                path
                for path in self.folder.glob("*=*")
                if date_filter(date.fromisoformat(_value(path)))
            ]
        reader = (
            self.spark.read.format(file_format)
            .schema(f"{ddl}, part bigint")
            .option("basePath", str(self.folder))
        )
        return reader.load(list(map(str, paths))).filter(active_parts_filter)
