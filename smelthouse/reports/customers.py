"""Customer purchasing reports. `lines` holds the cleaned order lines with gold column names.

Window functions run on one row per customer and day or month, so partition size is bounded by the date range
even under heavy skew, such as one account with a third of all lines.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    first,
    lag,
    lit,
    try_divide,
)

from smelthouse.functions.amounts import total
from smelthouse.functions.dates import month_start, calendar_months_between
from smelthouse.operators.ordering import exact_percentiles
from smelthouse.storage.scratch import checkpoint


def lifetime_summary(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Summarize orders, spending and the longest gap between orders per customer, including those without sales."""
    distinct_counts = lines.groupBy("customer_id").agg(
        count_distinct("order_number").alias("order_count"),
        count_distinct("product_number").alias("product_count"),
    )
    daily_sales = lines.groupBy("customer_id", "order_date").agg(
        F.sum("sales_amount").alias("sales_amount")
    )
    previous_order_date = lag("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    order_stats = (
        daily_sales.withColumn("gap", datediff("order_date", previous_order_date))
        .groupBy("customer_id")
        .agg(
            F.sum("sales_amount").alias("sales_amount"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.max("gap").alias("longest_gap_days"),
        )
    )
    return (
        customers.join(distinct_counts, "customer_id", "left")
        .join(order_stats, "customer_id", "left")
        .fillna(0, ["order_count", "product_count", "sales_amount"])
        .withColumn("mean_order_value", try_divide("sales_amount", "order_count"))
    )


def rfm_measures(lines: DataFrame, customer_ids: DataFrame, as_of: date) -> DataFrame:
    """Compute recency in days, distinct order days and spending per known customer from orders before `as_of`."""
    measures = (
        lines.where(col("order_date") < as_of)
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of), F.max("order_date")).alias("recency_days"),
            count_distinct("order_date").alias("frequency"),
            total("sales_amount").alias("monetary"),
        )
    )
    return measures.join(customer_ids, "customer_id")


def with_rfm_scores(measures: DataFrame) -> DataFrame:
    """Add a quintile score from 1 to 5 per measure: 1, plus 1 for each full 20% of customers who rank lower.

    At least 20% of customers rank strictly lower exactly when a value exceeds the 20th percentile, and so
    on. Four exact percentiles per measure therefore determine every score without a global ranking.
    """
    measures = checkpoint(measures)
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    unpivoted = measures.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    quintiles = {f"p{percent}": percent for percent in (20, 40, 60, 80)}
    percentiles = exact_percentiles(
        unpivoted.groupBy("score", "merit").count(),
        ["score"],
        "merit",
        "count",
        quintiles,
    )
    thresholds = {
        row["score"]: [row[name] for name in quintiles] for row in percentiles.collect()
    }
    scores = {
        score: sum(
            (
                (metric > threshold).cast("int")
                for threshold in thresholds.get(score, [])
            ),
            lit(1),
        )
        for score, metric in metrics.items()
    }
    return measures.withColumns(scores)


def retention_by_cohort(lines: DataFrame) -> DataFrame:
    """Compute monthly active customers, revenue and retention for each cohort, defined by first order month."""
    monthly_sales = (
        lines.dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(total("sales_amount").alias("sales_amount"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    activity = monthly_sales.groupBy(
        "cohort_month",
        calendar_months_between("cohort_month", "month").alias("months_since"),
    ).agg(
        count("*").alias("active_customers"),
        F.sum("sales_amount").alias("sales_amount"),
    )
    cohort_size = first("active_customers").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        "sales_amount",
        (col("active_customers") / cohort_size).alias("retention"),
    )
