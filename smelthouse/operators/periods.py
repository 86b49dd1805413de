"""Validity periods for versioned (SCD Type 2) records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    date_sub,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from smelthouse.session import shuffle_partitions

_MAX_SALTS_PER_DAY = 256


def with_validity_end(
    versions: DataFrame,
    keys: Sequence[Column | str],
    start_col: str,
    tiebreakers: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add `output_col` with the day before the key's next version starts, or null if there is none.

    Versions are ordered by `start_col`, then `tiebreakers`, nulls first. Null keys form one history.

    A history may be too large for one task, so it is bucketed by day and salt. A version that is not the last in
    its bucket is superseded on its start date, regardless of the other buckets. Only the last version of each
    bucket must be compared across buckets, and the number of those is bounded by the number of days.
    """
    order_by = [start_col, *tiebreakers]
    start_date = col(start_col).cast("date")
    num_salts = min(shuffle_partitions(versions.sparkSession), _MAX_SALTS_PER_DAY)
    salt = pmod(xxhash64(*order_by, spark_partition_id()), lit(num_salts))
    salted = versions.withColumn(
        "_lane", struct(start_date.alias("day"), salt.alias("number"))
    )

    has_next_in_bucket = lead(lit(True)).over(
        Window.partitionBy(*keys, "_lane").orderBy(*order_by)
    )
    flagged = salted.withColumn("_stays_in", when(has_next_in_bucket, col("_lane")))

    next_bucket_date = lead(start_date).over(
        Window.partitionBy(*keys, "_stays_in").orderBy(*order_by)
    )
    next_start_date = when(isnull("_stays_in"), next_bucket_date).otherwise(start_date)
    return flagged.select(
        *versions.columns, date_sub(next_start_date, 1).alias(output_col)
    )


def build_change_periods(
    df: DataFrame, keys: Sequence[str], date_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return one row per period in which a key's `tracked_cols` are unchanged.

    `df` must have at most one row per key and day, so each window partition is bounded by the number of days.
    The result has the keys, `version_no`, the tracked columns, `valid_from` and `valid_to`.
    """
    window = Window.partitionBy(*keys).orderBy(date_col)
    state = struct(*tracked_cols)
    changes = df.withColumn("_same", state.eqNullSafe(lag(state).over(window))).where(
        "NOT _same"
    )
    return changes.select(
        *keys,
        row_number().over(window).alias("version_no"),
        *tracked_cols,
        col(date_col).alias("valid_from"),
        date_sub(lead(date_col).over(window), 1).alias("valid_to"),
    )


def is_valid_period(start_col: str, end_col: str) -> Column:
    """Return true if the period has a non-null start and does not end before it."""
    return isnotnull(start_col) & (isnull(end_col) | (col(end_col) >= col(start_col)))
