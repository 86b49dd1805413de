"""Streaming sources that read fully written files from landing directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from smelthouse.sources.schemas import EXTRACTS, to_ddl

# A backlog is processed in batches of about this size, so that a failure reprocesses only one batch.
BATCH_BYTES = 256 * 2**30


def file_stream(
    spark: SparkSession, batch_bytes: int = BATCH_BYTES
) -> DataStreamReader:
    """Return a reader for files of any age. By default Spark ignores files over a week older than the newest."""
    return spark.readStream.options(maxFileAge="36500d", maxBytesPerTrigger=batch_bytes)


def read_feed(
    spark: SparkSession, path: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files from `path` recursively, using the declared schema of the feed `name`."""
    return (
        file_stream(spark, batch_bytes)
        .schema(to_ddl(EXTRACTS[name]))
        .parquet(path, recursiveFileLookup=True)
    )
