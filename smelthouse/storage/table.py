"""A versioned Parquet table with atomic commits.

Spark's overwrite mode deletes the old files before it writes, so a failed job leaves no table. Here each
write goes to a new directory, and a small numbered manifest then lists the active directories:

    <table>/data/<write>/...          immutable Parquet files
    <table>/versions/0000000007.json  readers use the highest-numbered manifest

A table can be split into named partitions, so that a merge rewrites only some of them. To write partitions,
add a string column named by `PART`. Concurrent writers are not supported.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from smelthouse.sources.schemas import Columns, to_ddl
from smelthouse.storage.files import HadoopFileSystem
from smelthouse.storage.log import MetadataLog

PART = "table_part"
_DEFAULT_PARTITION = "whole"

Labels = Mapping[str, Any]


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's schema does not match that of the target table."""


class TableNotFoundError(LookupError):
    """Raised when reading a table that has no published version."""


@dataclass(frozen=True)
class Version:
    """A table snapshot. `labels` identify the run or batch that produced it."""

    number: int
    columns: Columns
    folders: Mapping[str, str]
    rows_written: int
    labels: Labels


class Table:
    """The table at `location`. Writes must match `columns` if given, otherwise the current version's schema.

    Versions are recorded in `log`. Tables that must be committed together share a log.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        columns: Columns | None = None,
        log: MetadataLog | None = None,
        fs: HadoopFileSystem | None = None,
    ):
        self.spark = spark
        self.location = location
        self.name = location.rpartition("/")[2]
        self.files = fs or HadoopFileSystem(spark, location)
        self._columns = columns
        self._log = log or MetadataLog(spark, f"{location}/versions")

    def version(self) -> Version | None:
        """Return the current version, or None if the table has never been published."""
        entry = self._log.read().get(self.name)
        return Version(**entry) if entry else None

    def last_version_labelled(self, name: str, value: str | int | None) -> Version:
        """Return the latest version in the table's history whose label `name` equals `value`."""
        for versions in self._log.history():
            if (
                self.name in versions
                and versions[self.name]["labels"].get(name) == value
            ):
                return Version(**versions[self.name])
        raise TableNotFoundError(
            f"{self.location} has no version with {name} {value!r}"
        )

    def label(self, name: str) -> Any:
        """Return a label of the current version, or None if it is not set."""
        current = self.version()
        return current.labels.get(name) if current else None

    def read(
        self, partitions: Collection[str] | None = None, version: Version | None = None
    ) -> DataFrame:
        """Read a snapshot of the given partitions (all by default). Later writes do not affect the DataFrame."""
        version = version or self.version()
        if version is None:
            raise TableNotFoundError(self.location)
        paths = [
            self.folder(name, version)
            for name in version.folders
            if partitions is None or name in partitions
        ]
        return self.spark.read.schema(to_ddl(version.columns)).parquet(*paths)

    def as_sql(self, partitions: Collection[str] | None = None) -> str:
        """Return a SQL query equivalent to `read`, pinned to the current version."""
        current = self.version()
        folders = [
            folder
            for name, folder in current.folders.items()
            if partitions is None or name in partitions
        ]
        if folders:
            return (
                f"SELECT * FROM parquet.`{self.location}/data/{{{','.join(folders)}}}`"
            )
        return f"SELECT {', '.join(f'CAST(NULL AS {dtype}) AS `{c}`' for c, dtype in current.columns.items())} LIMIT 0"

    def folder(self, partition: str, version: Version) -> str:
        """Return the directory containing a partition's data files."""
        return f"{self.location}/data/{version.folders[partition]}"

    def create(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if self.version() is None:
            self.clear()

    def clear(self, labels: Labels | None = None) -> None:
        """Truncate the table by publishing an empty version with the declared schema."""
        if self._columns is None:
            raise ValueError(f"{self.location} cannot be created without columns")
        current = self.version()
        self.publish(
            Version(
                current.number + 1 if current else 1,
                self._columns,
                {},
                0,
                dict(labels or {}),
            )
        )

    def replace(self, df: DataFrame, labels: Labels | None = None) -> "Table":
        """Overwrite the entire table with `df`."""
        self.publish(self.stage(df, labels))
        return self

    def replace_parts(
        self, partitions: Collection[str], df: DataFrame, labels: Labels | None = None
    ) -> None:
        """Overwrite `partitions` with `df`, which may also add new partitions. Other partitions are untouched."""
        self.publish(self.stage(df, labels, replacing=partitions))

    def append(self, df: DataFrame, batch: str) -> None:
        """Append `df` as a partition named `batch`. Idempotent: an existing batch is skipped."""
        current = self.version()
        if current is None or batch not in current.folders:
            staged = self.stage(df.withColumn(PART, lit(batch)), replacing=[])
            if current is None or staged.rows_written:
                self.publish(staged)

    def fold(self, partitions: Sequence[str]) -> None:
        """Compact `partitions` into one, named after the first. The table's rows and labels are preserved."""
        current = self.version()
        if current and current.folders.keys() & partitions[1:]:
            self.replace_parts(
                partitions,
                self.read(partitions).withColumn(PART, lit(partitions[0])),
                current.labels,
            )

    def stage(
        self,
        df: DataFrame,
        labels: Labels | None = None,
        replacing: Collection[str] | None = None,
    ) -> Version:
        """Write the next version without publishing it. By default it replaces every partition."""
        current = self.version()
        columns = self._checked_columns(df, current)
        written, row_count = self._write(df)
        retained = {}
        if current and replacing is not None:
            retained = {
                name: folder
                for name, folder in current.folders.items()
                if name not in replacing
            }
        if conflicts := sorted(retained.keys() & written.keys()):
            raise ValueError(
                f"{self.location}: rows fall into parts that are not being replaced: {conflicts}"
            )
        return Version(
            current.number + 1 if current else 1,
            columns,
            retained | written,
            row_count,
            dict(labels or {}),
        )

    def publish(self, version: Version) -> None:
        """Commit a staged version. Fails if another writer has published since it was staged."""
        current = self.version()
        if version.number != (current.number if current else 0) + 1:
            raise FileExistsError(
                f"{self.location} has got another version {version.number} in the meantime"
            )
        self._log.update({self.name: asdict(version)})

    def restore(self, version: Version) -> None:
        """Roll back to an earlier version without rewriting any data."""
        self.publish(replace(version, number=self.version().number + 1))

    def unused_folders(self) -> list[str]:
        """List directories from superseded or failed writes, safe to delete once no reader or writer is active."""
        current = self.version()
        referenced = (
            {folder.partition("/")[0] for folder in current.folders.values()}
            if current
            else set()
        )
        folders = self.files.matching(f"{self.location}/data/*")
        return [
            folder for folder in folders if folder.rpartition("/")[2] not in referenced
        ]

    def _checked_columns(self, df: DataFrame, current: Version | None) -> Columns:
        actual = {name: dtype for name, dtype in df.dtypes if name != PART}
        expected = self._columns or (current.columns if current else actual)
        if list(actual.items()) != list(expected.items()):
            raise SchemaMismatchError(
                f"{self.location} takes ({to_ddl(expected)}), not ({to_ddl(actual)})"
            )
        return actual

    def _write(self, df: DataFrame) -> tuple[dict[str, str], int]:
        """Write `df` to a new directory and return each partition's relative path and the row count."""
        path = self.files.new_folder(f"{self.location}/data")
        write_id = path.rpartition("/")[2]
        observation = Observation()
        writer = df.observe(observation, count("*").alias("rows")).write.option(
            "compression", "zstd"
        )
        if PART not in df.columns:
            writer.parquet(path)
            return {_DEFAULT_PARTITION: write_id}, observation.get["rows"]
        writer.partitionBy(PART).parquet(path)
        partitions = [
            folder.rpartition("=")[2]
            for folder in self.files.matching(f"{path}/{PART}=*")
        ]
        return {
            unquote(name): f"{write_id}/{PART}={name}" for name in partitions
        }, observation.get["rows"]
