"""Point-in-time queries and validation for product version history."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    to_date,
    when,
)

from smelthouse.functions.dates import month_sequence, month_start
from smelthouse.operators.frames import union_all
from smelthouse.operators.joins import lookup_as_of
from smelthouse.operators.periods import is_valid_period
from smelthouse.operators.ranking import first_per_key


def with_cost_as_of(sales: DataFrame, products: DataFrame) -> DataFrame:
    """As-of join each silver order line to the product version valid on its order date and compute the margin.

    A product number can have several histories, one per category; the version with the latest start date is used.
    Histories are contiguous and open-ended, so that version is always still valid and no end date filter is needed.
    """
    dedup_keys = ["prd_key", "prd_start_dt"]
    valid_versions = products.where(is_valid_period("prd_start_dt", "prd_end_dt"))
    version_lookup = first_per_key(
        valid_versions, dedup_keys, [desc("prd_id"), desc("cat_id"), desc("prd_cost")]
    ).select(
        col("prd_key").alias("sls_prd_key"),
        col("prd_start_dt").alias("sls_order_dt"),
        "prd_id",
        "cat_id",
        "prd_cost",
    )
    lines = sales.select(
        "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_quantity", "sls_sales"
    )
    margin = col("sls_sales") - col("sls_quantity").cast("bigint") * col("prd_cost")
    return lookup_as_of(
        lines, version_lookup, ["sls_prd_key"], "sls_order_dt"
    ).withColumn("margin", margin)


def summarize_catalog_at_month_ends(
    products: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the active version count, new version count and mean cost per category at each month end in the range.

    Versions that span the same month ends are pre-aggregated, so only the aggregates are exploded into months.
    """
    exclusive_end = least(date_add("prd_end_dt", 1), lit(last_day + timedelta(days=1)))
    month_ranges = (
        products.dropna(subset="prd_start_dt")
        .groupBy(
            "cat_id",
            month_start("prd_start_dt").alias("start_month"),
            add_months(month_start(exclusive_end), -1).alias("last_month"),
        )
        .agg(count("*").alias("versions"), F.sum("prd_cost").alias("cost"))
    )
    first_month = greatest("start_month", month_start(lit(first_day)))
    monthly = month_ranges.where(first_month <= col("last_month")).withColumn(
        "month", explode(month_sequence(first_month, "last_month"))
    )
    new_version_count = when(
        col("month") == col("start_month"), col("versions")
    ).otherwise(0)
    return monthly.groupBy(F.last_day("month").alias("month_end"), "cat_id").agg(
        F.sum("versions").alias("products"),
        F.sum(new_version_count).alias("started_in_month"),
        (F.sum("cost") / F.sum("versions")).alias("mean_cost"),
    )


def find_invalid_histories(versions: DataFrame) -> DataFrame:
    """Return raw keys whose history has a null start date, an inverted date range or multiple open-ended versions.

    Counts are sufficient to detect these, which avoids a sort. When versions share a start date, all but the
    last end on the previous day. Versions with a null start date sort first, and all but the last of them are
    open-ended, as is the final version in the history.
    """
    counts = versions.groupBy(col("prd_key").alias("raw_key")).agg(
        count("*").alias("versions"),
        count_if(isnull("prd_start_dt")).alias("missing_starts"),
        (count("prd_start_dt") - count_distinct(to_date("prd_start_dt"))).alias(
            "inverted_periods"
        ),
    )
    invalid_histories = counts.where("missing_starts > 0 OR inverted_periods > 0")
    return invalid_histories.withColumn(
        "open_versions", greatest("missing_starts", lit(1))
    )


def detect_key_drift(old_dim: DataFrame, new_dim: DataFrame) -> DataFrame:
    """Compare each product's minimum surrogate key across two dimensions and label it added, removed, same or moved."""
    natural_key = ["category_id", "product_number"]
    surrogate_keys = union_all(
        dimension.dropna(subset="product_number").select(
            *natural_key, col("product_key").alias(name)
        )
        for name, dimension in {"old_key": old_dim, "new_key": new_dim}.items()
    )
    status = (
        when(isnull("old_key"), "added")
        .when(isnull("new_key"), "removed")
        .when(col("old_key") == col("new_key"), "same")
        .otherwise("moved")
    )
    min_keys = surrogate_keys.groupBy(*natural_key).agg(
        F.min("old_key").alias("old_key"), F.min("new_key").alias("new_key")
    )
    return min_keys.withColumn("status", status)
