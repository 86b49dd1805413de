"""Compute a batch's changelog for tables where each delivery replaces all rows for its key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from smelthouse.operators.joins import lookup
from smelthouse.sources.schemas import RECEIVED
from smelthouse.storage.scratch import checkpoint
from smelthouse.storage.sorted_table import UpsertTable

SIGN = "sign"


def null_received_at() -> Column:
    """Return a typed null `received_at` for rows that come from a full load rather than a feed."""
    return lit(None).cast(RECEIVED["received_at"])


def build_delivery_changelog(
    table: UpsertTable, batch_df: DataFrame, *, split_deliveries: bool = False
) -> DataFrame:
    """Return all rows for the keys changed by `batch_df`, with `SIGN` 1 (insert), -1 (delete) or 0 (unchanged).

    Each key retains the rows with its latest `received_at`. A stored null timestamp is older than any delivery.
    Deliveries older than the stored one are ignored. A delivery with the same timestamp is ignored as a replay,
    unless `split_deliveries` is set, in which case it is the remainder of a delivery split across batches.

    The result is eagerly checkpointed so that consumers do not recompute it.
    """
    key = table.key
    received_at = col("received_at")
    stored_at = col("held")
    latest_at = col("latest")
    incoming = batch_df.dropna(subset=key).withColumn(SIGN, lit(1))
    combined = checkpoint(
        table.rows_of(incoming.select(key))
        .withColumn(SIGN, lit(0))
        .unionByName(incoming)
    )
    per_key = combined.groupBy(key).agg(
        F.max(when(col(SIGN) == 0, received_at)).alias("held"),
        F.max(when(col(SIGN) == 1, received_at)).alias("latest"),
    )
    changed = per_key.where(
        stored_at.isNull()
        | (latest_at >= stored_at if split_deliveries else latest_at > stored_at)
    )
    sign = when(received_at.eqNullSafe(latest_at), col(SIGN)).when(col(SIGN) == 0, -1)
    changelog = lookup(
        combined, changed.select(key, "latest"), [key], "inner"
    ).withColumn(SIGN, sign)
    return checkpoint(changelog.dropna(subset=SIGN).drop("latest"))
