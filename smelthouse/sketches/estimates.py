"""Distinct counts, percentiles, heavy hitters and key overlap, estimated with Spark's mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    substring,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    xxhash64,
    year,
)

from smelthouse.functions.amounts import total
from smelthouse.functions.codes import fill_unknown
from smelthouse.functions.dates import month_start
from smelthouse.operators.frames import union_all
from smelthouse.sources.schemas import Columns

BUYER_SKETCH_COLUMNS: Columns = {
    "category": "string",
    "order_month": "date",
    "buyers": "binary",
}

# Distinct-count sketches use 2 ** 14 buckets, for a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14


def buyer_sketches(star: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch (up to about 16 KB) of the buyers for each category and month."""
    return (
        star.dropna(subset=["customer_id", "order_date"])
        .groupBy(
            fill_unknown("category").alias("category"),
            month_start("order_date").alias("order_month"),
        )
        .agg(hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K).alias("buyers"))
    )


def buyers_per_period(sketches: DataFrame) -> DataFrame:
    """Merge the sketches to estimate monthly, yearly and all-time distinct buyers for each category."""
    date_str = col("order_month").cast("string")
    periods = array(substring(date_str, 1, 7), substring(date_str, 1, 4), lit("all"))
    return (
        sketches.withColumn("period_name", explode(periods))
        .groupBy("category", "period_name")
        .agg(hll_sketch_estimate(hll_union_agg("buyers")).alias("customers"))
    )


def order_value_percentiles(
    lines: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate order value percentiles per year.

    Each result is an observed value with a relative rank error of at most 1 / `accuracy`.
    """
    orders = (
        lines.dropna(subset="order_number")
        .groupBy("order_number")
        .agg(
            year(F.min("order_date")).alias("order_year"),
            total("sales_amount").alias("value"),
        )
        .dropna(subset="order_year")
    )
    values = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], accuracy
    )
    yearly = orders.groupBy("order_year").agg(
        count("*").alias("order_count"), values.alias("values")
    )
    percentile_cols = explode(map_from_arrays(lit(list(percentiles)), "values")).alias(
        "pct", "order_value"
    )
    return yearly.select("*", percentile_cols).select(
        "order_year", "pct", "order_count", "order_value"
    )


def heavy_hitters(
    df: DataFrame, column: str, min_share: float = 0.005, error: float = 0.0005
) -> DataFrame:
    """Return all non-null values found in at least `min_share` of rows, and none below `min_share` - 2 * `error`.

    A frequent-items sketch tracking k values has an error of less than 3 / k of the row count.
    """
    max_tracked = int(3 / error) + 1
    top_k = int(1 / (min_share - 2 * error)) + 1
    top_items = call_function("approx_top_k", col(column), lit(top_k), lit(max_tracked))
    candidates = df.agg(count("*").alias("rows"), top_items.alias("frequent")).select(
        "rows", inline("frequent")
    )
    return candidates.where(
        isnotnull("item") & (col("count") >= col("rows") * (min_share - error))
    ).select(
        col("item").cast("string").alias("key_value"),
        col("count").alias("estimated_rows"),
    )


def key_overlap(left_keys: DataFrame, right_keys: DataFrame) -> DataFrame:
    """Return one row estimating the distinct non-null keys in two single-column DataFrames and their intersection."""

    def hash_keys(keys: DataFrame, side: str) -> DataFrame:
        # Hash the keys because theta sketches ignore empty strings, which are valid keys here.
        return keys.toDF("key").dropna().select(xxhash64("key").alias(side))

    def estimate(sketch: Column) -> Column:
        return theta_sketch_estimate(sketch)

    left, right = (
        theta_sketch_agg(side, _HLL_LG_CONFIG_K) for side in ("left", "right")
    )
    return union_all(
        [hash_keys(left_keys, "left"), hash_keys(right_keys, "right")]
    ).agg(
        estimate(left).alias("left_keys"),
        estimate(right).alias("right_keys"),
        least(
            estimate(theta_intersection(left, right)), estimate(left), estimate(right)
        ).alias("shared_keys"),
    )
