"""Summary tables partitioned by month, so that a batch rewrites only the affected partitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit

from smelthouse.functions.dates import month_start
from smelthouse.operators.joins import Dimension, lookup
from smelthouse.storage.table import PART, Table


def upsert_rows(
    existing: DataFrame, updates: Dimension, keys: Sequence[str]
) -> DataFrame:
    """Upsert `updates`, which must have one row per key, into `existing`. Existing rows with a null key are kept."""
    return lookup(existing, updates.select(*keys), keys, "anti").unionByName(
        updates.rows
    )


class MonthlyTable:
    """A table partitioned by the month of the `day` column."""

    def __init__(self, table: Table, day: Column | str):
        self.table = table
        self._part = coalesce(month_start(day).cast("string"), lit("undated"))

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the current version of the table, optionally restricted to `partitions`."""
        return self.table.read(partitions)

    def load(self, df: DataFrame) -> None:
        """Overwrite the table with `df`."""
        self.table.replace(self._gathered(df))

    def upsert(self, df: DataFrame, keys: Sequence[str], batch_id: str) -> None:
        """Upsert `df` on `keys`. The keys must determine the partition month."""
        updates, partitions = self._locate(df)
        if partitions:
            self._rewrite(
                partitions, upsert_rows(self.read(partitions), updates, keys), batch_id
            )

    def add(
        self, deltas: DataFrame, keys: Sequence[str], count_col: str, batch_id: str
    ) -> None:
        """Add `deltas` to all non-key columns once per batch, and drop groups whose `count_col` becomes 0."""
        if self.table.label("batch") == batch_id:
            return
        materialized, partitions = self._locate(deltas)
        if partitions:
            sums = [
                F.sum(name).alias(name) for name in deltas.columns if name not in keys
            ]
            summary = (
                self.read(partitions)
                .unionByName(materialized.rows)
                .groupBy(*keys)
                .agg(*sums)
            )
            self._rewrite(partitions, summary.where(col(count_col) != 0), batch_id)

    def _rewrite(self, partitions: Sequence[str], df: DataFrame, batch_id: str) -> None:
        self.table.replace_parts(partitions, self._gathered(df), {"batch": batch_id})

    def _locate(self, df: DataFrame) -> tuple[Dimension, list[str]]:
        """Materialize `df` and collect its partition values in the same pass."""
        observation = Observation()
        materialized = Dimension.of(
            df.observe(observation, collect_set(self._part).alias("parts"))
        )
        return materialized, list(observation.get["parts"])

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Add the partition column and rebalance, so small partitions get one file and large ones span tasks."""
        return df.withColumn(PART, self._part).hint("rebalance", PART)
