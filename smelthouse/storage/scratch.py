"""Intermediate data, kept in the shared folder that the cluster names in `spark.checkpoint.dir`.

Nothing is kept on an executor's own disk or memory, so losing an executor loses no finished work.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from smelthouse.session import is_local, settings

_CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_SCAN_PLAN_NODES = {
    "LogicalRelation",
    "LogicalRDD",
    "LocalRelation",
    "Project",
    "Filter",
    "Union",
}
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` and return it with its lineage truncated."""
    _shared_folder(df.sparkSession)
    # Re-alias the columns to avoid ambiguous references when the result is joined back to its source.
    return df.toDF(*df.columns).checkpoint()


def is_materialized(df: DataFrame) -> bool:
    """Return whether `df` is a deterministic scan of files or checkpoints that can be re-read instead of copied."""

    def is_scan(plan) -> bool:
        children = plan.children()
        return plan.nodeName() in _SCAN_PLAN_NODES and all(
            is_scan(children.apply(n)) for n in range(children.size())
        )

    plan = df._jdf.queryExecution().analyzed()
    return plan.deterministic() and is_scan(plan)


def scratch_table(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize `df` as Parquet, an alternative to `checkpoint` for large or wide DataFrames.

    Parquet provides compression and column pruning for later reads.
    Upstream shuffle files are no longer needed after the write, so Spark is told to clean them up immediately.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, prefix)
    with settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for this job's temporary files."""
    return f"{_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="smelthouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir
