"""Order and fulfilment reports. `lines` holds the cleaned order lines with gold-layer column names."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
)

from smelthouse.functions.amounts import total
from smelthouse.functions.codes import fill_unknown
from smelthouse.functions.dates import month_start
from smelthouse.operators.frames import union_all
from smelthouse.operators.joins import lookup
from smelthouse.operators.ordering import exact_percentiles
from smelthouse.sources.schemas import Columns

ORDER_COLUMNS: Columns = {
    "order_number": "string",
    "customer_id": "bigint",
    "customer_key": "bigint",
    "order_date": "date",
    "last_shipping_date": "date",
    "line_count": "bigint",
    "product_count": "bigint",
    "quantity": "bigint",
    "sales_amount": "bigint",
    "fully_shipped": "boolean",
}


def build_order_fact(lines: DataFrame, customer_keys: DataFrame) -> DataFrame:
    """Aggregate to one row per order. An order with several customers is assigned to the one with the most lines."""
    lines = lines.dropna(subset="order_number")
    agg_exprs = [
        F.min("order_date").alias("order_date"),
        F.max("last_shipping_date").alias("last_shipping_date"),
        *(
            total(name).alias(name)
            for name in ("line_count", "quantity", "sales_amount")
        ),
        bool_and("fully_shipped").alias("fully_shipped"),
    ]
    line_cols = {
        "last_shipping_date": col("shipping_date"),
        "line_count": lit(1),
        "fully_shipped": isnotnull("shipping_date"),
    }
    per_customer = (
        lines.withColumns(line_cols)
        .groupBy("order_number", "customer_id")
        .agg(*agg_exprs)
    )
    sort_key = struct(isnull("customer_id"), -col("line_count"), "customer_id")
    orders = per_customer.groupBy("order_number").agg(
        F.min(sort_key)["customer_id"].alias("customer_id"), *agg_exprs
    )
    product_counts = lines.groupBy("order_number").agg(
        count_distinct("product_number").alias("product_count")
    )
    order_fact = lookup(
        orders.join(product_counts, "order_number"),
        customer_keys,
        ["customer_id"],
        skew_like=lines,
    )
    return order_fact.select(*ORDER_COLUMNS)


def shipping_delays(star: DataFrame) -> DataFrame:
    """Compute late line counts and the mean and exact percentiles of days to ship, per country and order month."""
    group_cols = ["country", "order_month"]
    histogram = (
        star.withColumns(
            {
                "country": fill_unknown("country"),
                "order_month": month_start("order_date"),
            }
        )
        .withColumn("delay", datediff("shipping_date", "order_date"))
        .where("delay >= 0")
        .groupBy(*group_cols, "delay")
        .agg(
            count("*").alias("line_count"),
            count_if(col("shipping_date") > col("due_date")).alias("late_lines"),
            F.sum("delay").alias("days"),
        )
    )
    percentiles = {"median_days": 50, "p95_days": 95}
    return exact_percentiles(
        histogram, group_cols, "delay", "line_count", percentiles
    ).select(
        *group_cols,
        "line_count",
        "late_lines",
        (col("days") / col("line_count")).alias("mean_days"),
        *percentiles
    )


def daily_backlog(lines: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Compute the lines and revenue ordered but not yet shipped for each day in the date range.

    To avoid exploding a line into one row per open day, each line emits deltas on the days it opens, becomes
    overdue and ships. The deltas are aggregated to one row per day, and their running sum gives the backlog.
    """
    measures = ("open_lines", "open_amount", "overdue_lines")

    def event(day: Column, *deltas: Column | int) -> Column:
        delta_cols = (
            lit(delta).cast("bigint").alias(name)
            for name, delta in zip(measures, deltas)
        )
        return struct(greatest(day, lit(start_date)).alias("backlog_date"), *delta_cols)

    order_date = col("order_date")
    ship_date = col("shipping_date")
    amount = col("sales_amount")
    overdue_date = least(
        greatest(coalesce(date_add("due_date", 1), ship_date), order_date), ship_date
    )
    events = array(
        event(order_date, 1, amount, 0),
        event(overdue_date, 0, 0, 1),
        event(ship_date, -1, -amount, -1),
    )
    changes = (
        lines.where(order_date < ship_date)
        .select(inline(events))
        .where(col("backlog_date") <= end_date)
    )

    days = lines.sparkSession.range((end_date - start_date).days + 1, numPartitions=1)
    date_spine = days.select(
        date_add(lit(start_date), col("id").cast("int")).alias("backlog_date")
    )
    daily = (
        union_all([changes, date_spine])
        .groupBy("backlog_date")
        .agg(*(total(m).alias(m) for m in measures))
    )
    running_window = Window.orderBy("backlog_date")
    return daily.withColumns(
        {name: F.sum(name).over(running_window) for name in measures}
    )
