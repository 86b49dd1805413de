"""Global row numbers, running totals and exact quantiles, without a single-partition sort.

An unpartitioned window sends every row to one task. These operators range-partition the rows about evenly,
compute within each partition, and add an offset from the preceding partitions. Sort order is ascending with nulls
first, and strings are compared by code point.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from smelthouse.functions.amounts import total
from smelthouse.functions.constants import typed_literal
from smelthouse.session import shuffle_partitions
from smelthouse.storage.scratch import checkpoint

_RANGE = "_range"
_POSITION = "_position"
_ORIGIN = "_origin"

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_POSITION_MASK = (1 << 33) - 1

# The maximum number of values that `approx_top_k` can track.
_MAX_SKETCH_SIZE = 1_000_000


def with_surrogate_key(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, first: int = 1
) -> DataFrame:
    """Prepend `output_col` with consecutive row numbers, ordered by `order_by` and starting at `first`."""
    # Observe the partition sizes during the checkpoint. The sketch is exact if it can track every partition.
    capacity = min(2 * shuffle_partitions(df.sparkSession), _MAX_SKETCH_SIZE)
    observation = Observation()
    sketch = expr(f"approx_top_k({_RANGE}, {capacity}, {capacity})").alias("sizes")
    ranges = checkpoint(_partition_by_range(df, order_by).observe(observation, sketch))
    sizes = dict(
        observation.get["sizes"]
        if capacity < _MAX_SKETCH_SIZE
        else ranges.groupBy(_RANGE).count().collect()
    )
    return ranges.select(
        (_range_offset(sizes) + col(_POSITION) + first).alias(output_col), *df.columns
    )


def with_running_total(
    df: DataFrame,
    order_by: Sequence[Column | str],
    measure: Column | str,
    output_col: str,
) -> tuple[DataFrame, int]:
    """Add `output_col` with the sum of an integer measure over all preceding rows. Also return the grand total."""
    ranges = checkpoint(_partition_by_range(df, order_by))
    range_totals = dict(ranges.groupBy(_RANGE).agg(total(measure)).collect())
    preceding_rows = (
        Window.partitionBy(_RANGE)
        .orderBy(_POSITION)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_total = _range_offset(range_totals) + coalesce(
        F.sum(measure).over(preceding_rows), lit(0)
    )
    return ranges.select(*df.columns, running_total.alias(output_col)), sum(
        range_totals.values()
    )


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    percents: Mapping[str, int],
) -> DataFrame:
    """Return, per key, the sums of `weight_col` and any extra columns, plus a percentile column for each of `percents`.

    `weight_col` holds the frequency of each non-null value for each non-null key. Percentile p of n values
    is the value at rank ceil(p * n / 100) (nearest-rank method). A key may have any number of distinct values.
    """
    ranges = checkpoint(_partition_by_range(histogram, [*keys, value_col]))
    key_window = Window.partitionBy(*keys)
    range_totals = ranges.groupBy(*keys, _RANGE).agg(F.sum(weight_col).alias("_held"))
    range_totals = range_totals.select(
        *keys,
        _RANGE,
        (F.sum("_held").over(key_window.orderBy(_RANGE)) - col("_held")).alias(
            "_before"
        ),
        F.sum("_held").over(key_window).alias("_total"),
    )
    running_weight = F.sum(weight_col).over(
        Window.partitionBy(*keys, _RANGE).orderBy(value_col)
    )
    cumulative = ranges.withColumn("_within", running_weight).join(
        range_totals, [*keys, _RANGE]
    )

    def percentile(percent: int) -> Column:
        position = col("_before") + col("_within")
        return F.min(when(position * 100 >= col("_total") * percent, col(value_col)))

    sums = [
        F.sum(name).alias(name)
        for name in histogram.columns
        if name not in (*keys, value_col)
    ]
    return cumulative.groupBy(*keys).agg(
        *sums, *(percentile(p).alias(name) for name, p in percents.items())
    )


def _partition_by_range(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort `df`, adding each row's partition id and its position within that partition.

    Spark samples the range boundaries, so they vary between evaluations until the result is checkpointed.
    Using the source partition id as a tiebreaker lets a boundary split a long run of equal rows.
    """
    ranges = (
        df.withColumn(_ORIGIN, spark_partition_id())
        .repartitionByRange(*order_by, _ORIGIN)
        .sortWithinPartitions(*order_by)
    )
    position = monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    return ranges.select(
        *df.columns, spark_partition_id().alias(_RANGE), position.alias(_POSITION)
    )


def _range_offset(range_totals: Mapping[int, int]) -> Column:
    """Return the sum of `range_totals` over all ranges that precede the row's own."""
    offsets = [
        0,
        *accumulate(
            range_totals.get(range_id, 0)
            for range_id in range(max(range_totals, default=0))
        ),
    ]
    return get(typed_literal(offsets, "array<bigint>"), _RANGE)
