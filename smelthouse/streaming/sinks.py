"""Streaming sinks, and helpers for starting checkpointed queries that can be stopped and resumed."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from smelthouse.merges.parts import MonthlyTable
from smelthouse.session import fixed_partition_count, settings
from smelthouse.sources.schemas import Columns, to_ddl
from smelthouse.storage.table import PART, Table
from smelthouse.storage.warehouse import Warehouse
from smelthouse.streaming.inputs import file_stream

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_SHUFFLE_PARTITIONS_LOCK = Lock()


@dataclass(frozen=True)
class AppendOnlyTable:
    """A table written by Spark's Parquet sink, whose metadata log commits each batch atomically and exactly once."""

    layer: str
    name: str
    columns: Columns

    def append(
        self, warehouse: Warehouse, df: DataFrame, every: str | None
    ) -> StreamingQuery:
        """Start a streaming query that appends `df` to the table."""
        writer = (
            df.select(*self.columns)
            .writeStream.format("parquet")
            .option("path", self._path(warehouse))
        )
        return start(writer, warehouse, f"{self.layer}_{self.name}", every)

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the rows committed so far."""
        return warehouse.spark.read.schema(to_ddl(self.columns)).parquet(
            self._path(warehouse)
        )

    def follow(self, warehouse: Warehouse) -> DataFrame:
        """Read the table as a streaming DataFrame."""
        return (
            file_stream(warehouse.spark)
            .schema(to_ddl(self.columns))
            .parquet(self._path(warehouse))
        )

    def _path(self, warehouse: Warehouse) -> str:
        return warehouse.path(self.layer, self.name)


def append_into(
    table: Table,
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> DataStreamWriter:
    """Return a writer that applies `transform` to each micro-batch and appends the result to `table`.

    A retried batch overwrites its own partition. It cannot be skipped, because Spark only commits a stream's
    state when the batch is consumed.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        partition = batch_name(batch_id)
        table.replace_parts(
            [partition], transform(batch_df).withColumn(PART, lit(partition))
        )
        compact_earlier_batches(table, batch_id)

    table.create()
    return df.writeStream.foreachBatch(write_batch)


def batch_name(batch_id: int) -> str:
    """Return the name that identifies a micro-batch in table partitions and labels."""
    return f"batch-{batch_id}"


def compact_earlier_batches(table: Table, batch_id: int, every: int = 100) -> None:
    """Compact per-batch partitions so that a long-running stream does not accumulate small files.

    Compaction is tiered: each group of `every` batches is merged into one partition, each group of `every` such
    partitions is merged again, and so on. Batch `batch_id` is excluded, as it is the only one Spark may retry.
    """
    span = every
    while batch_id and batch_id % span == 0:
        table.fold(
            [
                batch_name(start_id)
                for start_id in range(batch_id - span, batch_id, span // every)
            ]
        )
        span *= every


def upsert_into(
    table: MonthlyTable, aggregates: DataFrame, keys: Sequence[str]
) -> DataStreamWriter:
    """Return a writer that upserts each micro-batch's updated aggregates into `table`. Retries are idempotent."""
    table.table.create()
    return aggregates.writeStream.foreachBatch(
        lambda df, batch_id: table.upsert(df, keys, batch_name(batch_id))
    )


def start(
    writer: DataStreamWriter, warehouse: Warehouse, name: str, every: str | None
) -> StreamingQuery:
    """Start a query with trigger interval `every`, e.g. '1 minute'. If unset, process the available data and stop."""
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", warehouse.path("progress", name)).start()


def start_stateful(
    writer: DataStreamWriter,
    warehouse: Warehouse,
    name: str,
    every: str | None,
    num_partitions: int | None = None,
) -> StreamingQuery:
    """Like `start`, for an aggregation. The first run fixes its state at `num_partitions` (default: one per core).

    Every batch commits each state partition, and Spark never coalesces small ones, so the high partition count
    used for batch shuffles would be wasteful. Spark reads it from the session config, which is restored afterwards.
    """
    spark = warehouse.spark
    with _SHUFFLE_PARTITIONS_LOCK, settings(
        spark,
        {_SHUFFLE_PARTITIONS_CONF: str(num_partitions or fixed_partition_count(spark))},
    ):
        return start(writer.outputMode("update"), warehouse, name, every)
