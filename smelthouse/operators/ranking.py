"""Top-N selection and deduplication per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key, ordered by `order_by`, with their 1-based row number in `rank_col`.

    Spark applies the limit both before and after the shuffle, so each task shuffles at most `limit` rows of a
    hot key. For a deterministic result, `order_by` must break all ties between distinct rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row according to `order_by`."""
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")
