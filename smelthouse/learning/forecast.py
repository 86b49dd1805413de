"""Seasonal forecast of monthly unit demand per category.

Outliers are not clipped. Quantiles make the forecast robust to data entry errors instead: across years for
seasonality, and across months for the annual level. Peaks that recur every year are fully preserved.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lead,
    lit,
    median,
    min_by,
    percentile,
    try_divide,
    zeroifnull,
)

from smelthouse.functions.amounts import total
from smelthouse.reports.sales import monthly_by_category
from smelthouse.storage.scratch import checkpoint

# Shrinkage threshold: a category's seasonal share gets no weight until it differs from the pooled share by more than
# this many median absolute deviations (MADs).
_SEASONAL_HARMONICS = 2


def forecast_demand(
    sales: DataFrame, year: int, history_years: int = 4, damping: float = 0.5
) -> DataFrame:
    """Return actual and forecast units for each month of `year` and each category with sales in the history window.

    The forecast is the product of the category's latest annual level, its median year-over-year growth factor raised
    to the power of `damping`, and the month's seasonal share.
    """
    quantity = col("quantity")
    month = F.month("order_month").alias("month")
    monthly = checkpoint(
        monthly_by_category(
            sales,
            date(year - history_years, 1, 1),
            date(year, 12, 31),
            quantity=total(quantity),
            lines=count("*"),
        ).select("*", month, (year - F.year("order_month")).alias("years_back"))
    )
    history = monthly.where("years_back > 0").withColumn(
        "demand", greatest(quantity, lit(0))
    )
    seasonal_shares = checkpoint(_estimate_seasonal_shares(history))

    quartiles = percentile(try_divide("demand", "share"), [0.25, 0.5, 0.75])
    yearly = history.join(seasonal_shares, ["category", "month"]).groupBy(
        "category", "years_back"
    )
    level = zeroifnull(sum(quartiles[i] for i in range(3)) / 3)
    yearly = yearly.agg(level.alias("level"), total("lines").alias("lines"))
    prior_year_level = lead("level").over(
        Window.partitionBy("category").orderBy("years_back")
    )
    by_category = yearly.withColumn(
        "growth", try_divide("level", prior_year_level)
    ).groupBy("category")
    projected_level = (
        min_by("level", "years_back") * coalesce(median("growth"), lit(1.0)) ** damping
    )
    levels = by_category.agg(
        projected_level.alias("level"), total("lines").alias("known_lines")
    ).where("known_lines > 0")

    forecast = (
        monthly.where("years_back = 0")
        .join(levels, "category")
        .join(seasonal_shares, ["category", "month"])
    )
    forecast_quantity = (col("level") * col("share")).alias("forecast_quantity")
    return forecast.select(
        "category", "order_month", quantity.alias("actual_quantity"), forecast_quantity
    )


def _estimate_seasonal_shares(history: DataFrame) -> DataFrame:
    """Estimate the `share` of annual demand that falls in each `month`, per category.

    Estimates are shrunk toward the pooled share across all categories, which is more stable for small categories.
    A category's own share gains weight as its deviation from the pooled share grows relative to its variation
    between years.
    """
    overall_demand = history.groupBy("years_back", "month").agg(
        F.sum("demand").alias("demand")
    )
    pooled_shares = (
        overall_demand.withColumn("share", _share_of_year())
        .groupBy("month")
        .agg(median("share").alias("pooled"))
    )

    shares = history.withColumn("share", _share_of_year("category"))
    shares = shares.withColumn(
        "own", median("share").over(Window.partitionBy("category", "month"))
    )
    mad = median(F.abs(col("share") - col("own"))).over(Window.partitionBy("category"))
    category_months = shares.withColumn("swing", mad).where("years_back = 1")
    deviation = col("own") - col("pooled")
    category_weight = greatest(
        1 - try_divide(_SEASONAL_HARMONICS * col("swing"), deviation) ** 2, lit(0.0)
    )
    share = zeroifnull("pooled") + zeroifnull(category_weight * deviation)
    return category_months.join(broadcast(pooled_shares), "month").select(
        "category", "month", share.alias("share")
    )


def _share_of_year(*partition_keys: str) -> Column:
    return try_divide(
        "demand",
        F.sum("demand").over(Window.partitionBy(*partition_keys, "years_back")),
    )
