"""Approximate aggregation jobs. `data_dir` is a directory of extracts or a refreshed warehouse.

Jobs that persist tables write to the `target` warehouse, defaulting to the one they read from.
"""

from pyspark.sql import DataFrame, SparkSession

from smelthouse.operators.frames import union_labelled
from smelthouse.plans.gold import current_versions
from smelthouse.plans.model import Model
from smelthouse.sketches.estimates import (
    BUYER_SKETCH_COLUMNS,
    buyer_sketches,
    buyers_per_period,
    heavy_hitters,
    key_overlap,
    order_value_percentiles,
)
from smelthouse.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    LOCATIONS,
    PERSONS,
    PRODUCTS,
    SALES,
)
from smelthouse.storage.warehouse import Warehouse


def approx_active_customers(
    spark: SparkSession, data_dir: str, target: str = ""
) -> DataFrame:
    """Write buyer sketches per category and month, then use them to estimate distinct buyers for every period."""
    table = Warehouse.for_results(spark, data_dir, target).table(
        "gold", "buyer_sketches", BUYER_SKETCH_COLUMNS
    )
    table.replace(buyer_sketches(Model.open(spark, data_dir).star(["category"])))
    return buyers_per_period(table.read())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper percentiles of order value for each year."""
    return order_value_percentiles(Model.open(spark, data_dir).lines)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which product and customer keys appear in at least 0.5% of order lines."""
    sales = Model.open(spark, data_dir).bronze(SALES)
    return union_labelled(
        "column_name",
        {key: heavy_hitters(sales, key) for key in ("sls_prd_key", "sls_cust_id")},
    )


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the join key overlap for each of the five gold-layer lookups without running the joins."""
    model = Model.open(spark, data_dir)
    customer_numbers = model.silver(CUSTOMERS).select("cst_key")
    sales = model.silver(SALES)
    products = current_versions(model.silver(PRODUCTS))
    overlap_by_lookup = {
        "person": key_overlap(customer_numbers, model.silver(PERSONS).select("cid")),
        "location": key_overlap(
            customer_numbers, model.silver(LOCATIONS).select("cid")
        ),
        "category": key_overlap(
            products.select("cat_id"), model.silver(CATEGORIES).select("id")
        ),
        "product": key_overlap(sales.select("sls_prd_key"), products.select("prd_key")),
        "customer": key_overlap(sales.select("sls_cust_id"), model.customer_ids),
    }
    return union_labelled("lookup_name", overlap_by_lookup)
