"""Spark session configuration and parallelism helpers. Nothing here affects job results."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_SETTINGS_LOCK = Lock()

# Force AQE skew join optimization for the SQL views, even if it adds a downstream shuffle.
FORCE_SKEW_JOIN_CONF = "spark.sql.adaptive.forceOptimizeSkewedJoin"

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    FORCE_SKEW_JOIN_CONF: "true",
    # Let Spark clean up a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The streaming queries never evict keys, so their state must be on disk rather than on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Cache all code generated by one merge or streaming batch so the next batch avoids recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit `master` under spark-submit, which sets it."""
    builder = SparkSession.builder.appName("smelthouse").config(
        map={**SETTINGS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit.

    Settings that already have the requested value are skipped, so overlapping blocks in two threads do not
    leak an override.
    """
    with _SETTINGS_LOCK:
        previous = {
            name: old
            for name, value in values.items()
            if (old := spark.conf.get(name, None)) != value
        }
        for name in previous:
            spark.conf.set(name, values[name])
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the maximum shuffle partition count, which also caps the useful number of splits for a hot key."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def fixed_partition_count(spark: SparkSession) -> int:
    """Return the partition count for data that cannot be repartitioned later, such as streaming state.

    Uses one partition per core. Because executors may join a cluster later, the core count is only used there
    if `spark.default.parallelism` is set. Otherwise, falls back to the shuffle partition count.
    """
    cores_are_known = is_local(spark) or spark.sparkContext.getConf().contains(
        "spark.default.parallelism"
    )
    return (
        spark.sparkContext.defaultParallelism
        if cores_are_known
        else shuffle_partitions(spark)
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent Spark jobs concurrently so that a small table does not leave the cluster idle.

    Waits for all jobs to finish, then returns their results in order or raises the first error.
    """
    if len(jobs) < 2:
        return [job() for job in jobs]
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
