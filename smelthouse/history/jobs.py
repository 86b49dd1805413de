"""History jobs. All accept a directory of extracts; those that do not read a feed also accept a stored warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from smelthouse.history.customers import (
    build_customer_versions,
    diff_customer_dimensions,
    with_customer_as_of,
)
from smelthouse.history.products import (
    find_invalid_histories,
    detect_key_drift,
    summarize_catalog_at_month_ends,
    with_cost_as_of,
)
from smelthouse.merges.customers import merge_customers
from smelthouse.merges.products import apply_version_corrections
from smelthouse.plans.gold import build_dim_customers, build_dim_products
from smelthouse.plans.model import FIRST_DAY, LAST_DAY, Model
from smelthouse.plans.silver import clean_products
from smelthouse.session import run_concurrently
from smelthouse.sources.schemas import (
    CATEGORIES,
    CUSTOMER_FEED,
    CUSTOMERS,
    LOCATIONS,
    PERSONS,
    PRODUCT_FEED,
    PRODUCTS,
    SALES,
)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 customer history for point-in-time lookups."""
    return build_customer_versions(Model.open(spark, data_dir).bronze(CUSTOMERS))


def sales_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order line to its customer's attributes as of the order date."""
    model = Model.open(spark, data_dir)
    return with_customer_as_of(
        model.silver(SALES), build_customer_versions(model.bronze(CUSTOMERS))
    )


def sales_product_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order line to its product's cost as of the order date."""
    model = Model.open(spark, data_dir)
    return with_cost_as_of(model.silver(SALES), model.silver(PRODUCTS))


def catalog_month_end(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Return month-end snapshots of product count and mean cost per category."""
    return summarize_catalog_at_month_ends(
        Model.open(spark, data_dir).silver(PRODUCTS), first_day, last_day
    )


def product_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product histories with invalid effective date ranges."""
    return find_invalid_histories(Model.open(spark, data_dir).bronze(PRODUCTS))


def product_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare product surrogate keys before and after a refresh applies the feed, so old extracts can be remapped."""
    model = Model.of_extracts(spark, data_dir)

    def build_refreshed_dim() -> DataFrame:
        merged = clean_products(
            apply_version_corrections(
                model.bronze(PRODUCTS), model.bronze(PRODUCT_FEED)
            )
        )
        return build_dim_products(merged, model.silver(CATEGORIES))

    return detect_key_drift(
        *run_concurrently(spark, lambda: model.dim_products, build_refreshed_dim)
    )


def dim_customers_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers inserted or updated when a refresh applies the feed, with the changed column names."""
    model = Model.of_extracts(spark, data_dir)

    def build_refreshed_dim() -> DataFrame:
        merged = merge_customers(model.silver(CUSTOMERS), model.bronze(CUSTOMER_FEED))
        timestamped = merged.withColumn("dwh_create_date", lit(model.run_time))
        return build_dim_customers(
            timestamped, model.silver(PERSONS), model.silver(LOCATIONS)
        )

    return diff_customer_dimensions(
        *run_concurrently(spark, lambda: model.dim_customers, build_refreshed_dim)
    )
