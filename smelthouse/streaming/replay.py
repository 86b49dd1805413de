"""Replay recorded input through a stream for backfills and testing."""

from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from smelthouse.sources.exports import restore_files
from smelthouse.storage.files import HadoopFileSystem
from smelthouse.storage.scratch import scratch_folder
from smelthouse.streaming.inputs import BATCH_BYTES, read_feed


def replay(
    spark: SparkSession,
    feeds: Mapping[str, Sequence[DataFrame]],
    start_query: Callable[..., StreamingQuery],
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Replay `feeds` in waves: write the next DataFrame of each feed, then run the stream until it catches up.

    `start_query` receives one streaming DataFrame per feed, in the order of `feeds`. It is called once per wave,
    so the stream resumes from its checkpoint each time.
    """
    landing_dir = scratch_folder(spark, "inbox")
    for wave_index, wave in enumerate(zip(*feeds.values(), strict=True)):
        for name, df in zip(feeds, wave):
            df.write.parquet(f"{landing_dir}/{name}/wave-{wave_index}")
        start_query(
            *(read_feed(spark, f"{landing_dir}/{n}", n, batch_bytes) for n in feeds)
        ).awaitTermination()


def land_exported_files(export_df: DataFrame, source: str, waves: int) -> Iterator[str]:
    """Restore a source's exported files into a new landing directory in waves, yielding its path after each wave."""
    spark = export_df.sparkSession
    landing_dir = scratch_folder(spark, "inbox")
    fs = HadoopFileSystem(spark, landing_dir)
    fs.make_folder(landing_dir)
    restored_paths = fs.matching(f"{restore_files(export_df, [source])}/{source}/*")
    for wave_index in range(waves):
        for path in restored_paths[wave_index::waves]:
            fs.move(path, f"{landing_dir}/{path.rpartition('/')[2]}")
        yield landing_dir
