"""LSM-style tables with key lookups and upserts whose cost scales with the batch size.

Each write appends a sorted run without rewriting existing data. A run consists of files sorted by key and an index
of each file's min and max key. A batch reads only the files whose range contains one of its keys. Runs are compacted
once the newer ones exceed a fraction of the preceding run's size, which keeps the run count low and write
amplification logarithmic.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, zeroifnull

from smelthouse.operators.frames import union_all, union_labelled
from smelthouse.operators.joins import Dimension, lookup
from smelthouse.operators.ordering import with_running_total
from smelthouse.sources.schemas import Columns, to_ddl
from smelthouse.storage.table import PART, Labels, Version
from smelthouse.storage.warehouse import Warehouse

# The leading underscore makes Spark skip the index directory when reading the run that contains it.
_KEY_RANGES_PATH = "_index/key_ranges"
_GONE, _RUN = "_gone", "_run"
_GROWTH_PER_RUN = 4


class SortedTable:
    """An append-only table that supports lookups on the `key` column."""

    def __init__(
        self, warehouse: Warehouse, layer: str, name: str, columns: Columns, key: str
    ):
        self.table = warehouse.table(layer, name, {**columns, _GONE: "boolean"})
        self.columns, self.key = columns, key

    def load(self, df: DataFrame, labels: Labels | None = None) -> None:
        """Overwrite the table with `df`."""
        self.table.publish(
            self._stage(
                self._marked(df), labels or {}, self._runs(self.table.version())
            )
        )

    def add(self, df: DataFrame, labels: Labels | None = None) -> None:
        """Append `df` as a new run. Existing labels are preserved unless overridden by `labels`."""
        self._add_run(self._marked(df), labels or {})

    def read(self, version: Version | None = None) -> DataFrame:
        """Read all rows at `version`, defaulting to the current version."""
        version = version or self.table.version()
        return self._live(
            [self.table.read([run], version) for run in self._runs(version) or [""]]
        )

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """Return the rows whose key is in the single-column DataFrame `keys`. Null keys never match."""
        version = self.table.version()
        lookup_keys = Dimension.of(keys.toDF(self.key).dropna().distinct())
        run_dirs = [self.table.folder(run, version) for run in self._runs(version)]
        indexed_dirs = [
            path
            for path in run_dirs
            if self.table.files.exists(f"{path}/{_KEY_RANGES_PATH}")
        ]
        files_by_dir = (
            self._files_holding(lookup_keys.rows, indexed_dirs) if indexed_dirs else {}
        )
        reader = self.table.spark.read.schema(to_ddl(version.columns))
        runs = [
            reader.parquet(*files_by_dir.get(path, [path])) for path in run_dirs
        ] or [reader.parquet()]
        return self._live([lookup(df, lookup_keys, [self.key], "semi") for df in runs])

    def compact(self) -> None:
        """Merge all runs into one to minimize the cost of a full table scan."""
        self._merge_runs(self._runs(self.table.version()))

    def _current(self, runs: Sequence[DataFrame]) -> DataFrame:
        """Combine `runs`, ordered oldest first, into their current state."""
        return union_all(runs)

    def _live(self, runs: Sequence[DataFrame]) -> DataFrame:
        return self._current(runs).where(~col(_GONE)).select(*self.columns)

    def _marked(self, df: DataFrame) -> DataFrame:
        return df.select(*self.columns, lit(False).alias(_GONE))

    def _add_run(self, df: DataFrame, labels: Labels) -> None:
        current = self.table.version()
        version = self._stage(df, {**(current.labels if current else {}), **labels}, [])
        if current and not version.rows_written:
            return
        self.table.publish(version)
        runs = self._runs(version)
        sizes = [version.labels[run] for run in runs]
        merge_start = len(runs) - 1
        while (
            merge_start > 0
            and sum(sizes[merge_start:]) * _GROWTH_PER_RUN > sizes[merge_start - 1]
        ):
            merge_start -= 1
        self._merge_runs(runs[merge_start:])

    def _merge_runs(self, latest_runs: Sequence[str]) -> None:
        if len(latest_runs) > 1:
            current = self.table.version()
            merged = self._current(
                [self.table.read([run], current) for run in latest_runs]
            )
            if len(latest_runs) == len(current.folders):
                merged = merged.where(~col(_GONE))
            self.table.publish(self._stage(merged, current.labels, latest_runs))

    def _stage(
        self, df: DataFrame, labels: Labels, replaced_runs: Sequence[str]
    ) -> Version:
        """Stage a sorted run and record its row count as a label.

        Range partitioning on both the key and the source partition ID lets a hot key span multiple files.
        """
        current = self.table.version()
        run = f"run-{current.number + 1 if current else 1:010d}"
        partitioned_df = df.withColumn(PART, spark_partition_id()).repartitionByRange(
            self.key, PART
        )
        sorted_df = partitioned_df.withColumn(PART, lit(run)).sortWithinPartitions(
            PART, self.key
        )
        version = self.table.stage(sorted_df, replacing=replaced_runs)
        run_dir = self.table.folder(run, version) if version.rows_written else None
        if run_dir and len(self.table.files.matching(f"{run_dir}/*.parquet")) > 1:
            by_file = self.table.read([run], version).groupBy(
                col("_metadata.file_name").alias("file")
            )
            ranges = by_file.agg(
                F.min(self.key).alias("low"), F.max(self.key).alias("high")
            )
            ranges.write.parquet(f"{run_dir}/{_KEY_RANGES_PATH}")
        retained_labels = {
            name: value for name, value in labels.items() if name not in replaced_runs
        }
        return replace(version, labels={**retained_labels, run: version.rows_written})

    def _files_holding(
        self, keys: DataFrame, run_dirs: Sequence[str]
    ) -> dict[str, list[str]]:
        """Return the files in each run directory whose min/max range contains at least one of `keys`.

        A range contains a key if the running key count is higher at its upper bound than at its lower bound.
        """
        key_type = self.columns[self.key]
        reader = self.table.spark.read.schema(
            f"file string, low {key_type}, high {key_type}"
        )
        ranges = union_labelled(
            "folder",
            {path: reader.parquet(f"{path}/{_KEY_RANGES_PATH}") for path in run_dirs},
        )
        bounds = ranges.dropna().selectExpr(
            "folder", "file", "stack(2, low, -1, high, 1) AS (value, side)"
        )
        events = union_all([bounds, keys.toDF("value").withColumn("side", lit(0))])
        counted, _ = with_running_total(
            events, ["value", "side"], (col("side") == 0).cast("int"), "keys_before"
        )
        keys_per_file = counted.groupBy("folder", "file").agg(
            F.sum(col("side") * col("keys_before")).alias("keys")
        )
        files_by_dir: dict[str, list[str]] = {path: [] for path in run_dirs}
        for path, file, _ in keys_per_file.where("keys > 0").collect():
            files_by_dir[path].append(f"{path}/{file}")
        return files_by_dir

    @staticmethod
    def _runs(version: Version | None) -> list[str]:
        return sorted(version.folders) if version else []


class UpsertTable(SortedTable):
    """A table in which new rows replace all existing rows with the same key. Null-key rows are never replaced."""

    def put(self, df: DataFrame, keys: DataFrame, labels: Labels | None = None) -> None:
        """Upsert `df`, and delete the rows for any key in the single-column DataFrame `keys` that is not in `df`."""
        tombstones = (
            keys.toDF(self.key).dropna().distinct().withColumn(_GONE, lit(True))
        )
        self._add_run(union_all([self._marked(df), tombstones]), labels or {})

    def as_sql(self, columns: Sequence[str], condition: str = "true") -> str:
        """Build a SQL query that selects `columns` from the current, non-deleted rows matching `condition`."""
        runs = self._runs(self.table.version()) or [""]
        run_queries = [
            f"SELECT *, {n} AS {_RUN} FROM ({self.table.as_sql([run])})"
            for n, run in enumerate(runs)
        ]
        from_clause = f"({' UNION ALL '.join(run_queries)}) AS own"
        if len(runs) > 1:
            join_condition = (
                f"own.{self.key} = newer.{self.key} AND own.{_RUN} < newer.{_RUN}"
            )
            latest = f"SELECT {self.key}, max({_RUN}) AS {_RUN} FROM ({' UNION ALL '.join(run_queries[1:])}) GROUP BY 1"
            from_clause += f" LEFT ANTI JOIN ({latest}) AS newer ON {join_condition}"
        return f"SELECT {', '.join(columns)} FROM {from_clause} WHERE NOT {_GONE} AND {condition}"

    def _current(self, runs: Sequence[DataFrame]) -> DataFrame:
        """Return each key's rows from the latest run containing it. Only the small, later runs are aggregated."""
        if len(runs) == 1:
            return runs[0]
        numbered_runs = [
            df.withColumn(_RUN, lit(run_index)) for run_index, df in enumerate(runs)
        ]
        latest_run_per_key = (
            union_all(numbered_runs[1:])
            .groupBy(self.key)
            .agg(F.max(_RUN).alias("_newest"))
        )
        joined = lookup(union_all(numbered_runs), latest_run_per_key, [self.key])
        return joined.where(col(_RUN) >= zeroifnull("_newest")).drop(_RUN, "_newest")
