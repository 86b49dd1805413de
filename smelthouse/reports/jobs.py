"""Reporting jobs. `data_dir` is a directory of extracts or a refreshed warehouse.

Jobs that persist tables write to the `target` warehouse, which defaults to the input warehouse.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from smelthouse.plans.gold import with_customer_key
from smelthouse.plans.model import FIRST_DAY, LAST_DAY, SNAPSHOT_DAY, Model
from smelthouse.reports.customers import (
    lifetime_summary,
    retention_by_cohort,
    rfm_measures,
    with_rfm_scores,
)
from smelthouse.reports.orders import (
    ORDER_COLUMNS,
    build_order_fact,
    daily_backlog,
    shipping_delays,
)
from smelthouse.reports.products import abc_analysis
from smelthouse.reports.sales import (
    best_sellers,
    buyers_by_product_line,
    revenue_cube,
    revenue_trend,
)
from smelthouse.storage.warehouse import Warehouse


def order_fact(spark: SparkSession, data_dir: str, target: str = "") -> DataFrame:
    """Publish the order lines rolled up to one row per order."""
    model = Model.open(spark, data_dir)
    table = Warehouse.for_results(spark, data_dir, target).table(
        "gold", "fact_orders", ORDER_COLUMNS
    )
    return table.replace(build_order_fact(model.lines, model.customer_keys)).read()


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, orders and customers by year, country and category, with all subtotals."""
    return revenue_cube(
        Model.open(spark, data_dir).star(["category"], ["customer_id", "country"])
    )


def monthly_sales_trend(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Report monthly revenue per category, with year-to-date total, moving average and year-over-year ratio."""
    period = first_day, last_day
    return revenue_trend(
        Model.open(spark, data_dir).star(["category"], period=period), *period
    )


def sales_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each product line's buyers by gender, marital status and age at the time of the order."""
    customer_columns = ["customer_id", "gender", "marital_status", "birth_date"]
    return buyers_by_product_line(
        Model.open(spark, data_dir).star(["product_line"], customer_columns)
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per country and year."""
    return best_sellers(
        Model.open(spark, data_dir).star(["product_number"], ["country"])
    )


def customer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's lifetime orders, spending and longest gap between orders."""
    model = Model.open(spark, data_dir)
    customers = with_customer_key(model.customer_countries).select(
        "customer_id", "customer_key", "country"
    )
    return lifetime_summary(model.lines, customers)


def product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each current product's sales, customer reach and ABC class by cumulative share of revenue."""
    model = Model.open(spark, data_dir)
    return abc_analysis(model.lines, model.dim_products)


def customer_rfm(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DAY
) -> DataFrame:
    """Score each purchasing customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    model = Model.open(spark, data_dir)
    return with_rfm_scores(rfm_measures(model.lines, model.customer_ids, as_of))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly customer retention for each cohort, defined by first order month."""
    return retention_by_cohort(Model.open(spark, data_dir).lines)


def shipping_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days to ship and missed due dates by country and month."""
    return shipping_delays(Model.open(spark, data_dir).star(customer=["country"]))


def open_order_backlog(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Report the daily backlog of lines and revenue ordered but not yet shipped."""
    return daily_backlog(Model.open(spark, data_dir).lines, first_day, last_day)
