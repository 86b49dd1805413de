"""Data quality jobs. `data_dir` is a directory of extracts or a refreshed warehouse.

Jobs that persist tables write to the `target` warehouse, which defaults to the input warehouse.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from smelthouse.operators.frames import union_labelled
from smelthouse.operators.profile import profile_columns
from smelthouse.plans.gold import (
    CUSTOMER_RENAMES,
    PRODUCT_RENAMES,
    current_versions,
    select_and_rename,
)
from smelthouse.plans.model import Model
from smelthouse.plans.silver import CURRENT_RULES, DRAFT_RULES
from smelthouse.quality.codes import CODED_COLUMNS, profile_code_values
from smelthouse.quality.integrity import CHECK_COLUMNS, MAX_FAILURE_RATE, check_star
from smelthouse.quality.keys import (
    join_fan_out,
    find_orphan_keys,
    find_source_mismatches,
)
from smelthouse.quality.lines import (
    summarize_date_validity,
    find_price_outliers,
    summarize_repairs,
    quarantine_invalid_lines,
)
from smelthouse.quality.reconcile import compare_rules, monthly_totals_by_layer
from smelthouse.quality.recovery import (
    find_recoverable_product_numbers,
    with_recovered_dates,
)
from smelthouse.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    LOCATIONS,
    PERSONS,
    PRODUCTS,
    SALES,
    SOURCES,
)
from smelthouse.storage.warehouse import Warehouse


def gold_integrity_checks(
    spark: SparkSession,
    data_dir: str,
    max_failure_rate: Decimal = MAX_FAILURE_RATE,
    target: str = "",
) -> DataFrame:
    """Run the star schema integrity checks, then persist and return the results."""
    model = Model.open(spark, data_dir)
    customers = select_and_rename(model.silver(CUSTOMERS), CUSTOMER_RENAMES)
    results = check_star(
        customers, model.dim_products, model.fact_sales, max_failure_rate
    )
    table = Warehouse.for_results(spark, data_dir, target).table(
        "audit", "integrity_checks", CHECK_COLUMNS
    )
    return table.replace(results).read()


def sales_quarantine(spark: SparkSession, data_dir: str, target: str = "") -> DataFrame:
    """Write valid and invalid order lines to separate tables, and return the invalid ones with their reasons."""
    warehouse = Warehouse.for_results(spark, data_dir, target)
    _, quarantine_table = quarantine_invalid_lines(
        warehouse, Model.open(spark, data_dir).silver(SALES)
    )
    return quarantine_table.read()


def orphan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product numbers and customer ids on orders that have no dimension row, with their revenue."""
    model = Model.open(spark, data_dir)
    products = select_and_rename(
        current_versions(model.silver(PRODUCTS)), PRODUCT_RENAMES
    )
    by_dimension = {
        "product": find_orphan_keys(model.lines, products, "product_number"),
        "customer": find_orphan_keys(model.lines, model.customer_ids, "customer_id"),
    }
    return union_labelled("dimension_name", by_dimension)


def product_number_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown product numbers on orders that match a current product when ignoring case and whitespace."""
    model = Model.open(spark, data_dir)
    return find_recoverable_product_numbers(
        model.lines,
        select_and_rename(current_versions(model.silver(PRODUCTS)), PRODUCT_RENAMES),
    )


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate join keys in the lookups that build gold, and how many rows each would add."""
    model = Model.open(spark, data_dir)
    customer_numbers = model.silver(CUSTOMERS).select("cst_key")
    category_ids = current_versions(model.silver(PRODUCTS)).select("cat_id")
    by_lookup = {
        "person": join_fan_out(customer_numbers, model.silver(PERSONS).select("cid")),
        "location": join_fan_out(
            customer_numbers, model.silver(LOCATIONS).select("cid")
        ),
        "category": join_fan_out(category_ids, model.silver(CATEGORIES).select("id")),
        "product": join_fan_out(
            model.lines.select("product_number"),
            model.products.select("product_number"),
        ),
    }
    return union_labelled("lookup_name", by_lookup)


def sales_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each amount and price repair is applied, and its impact on revenue."""
    return summarize_repairs(Model.open(spark, data_dir).bronze(SALES))


def sales_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why integer dates are rejected, and how many are recoverable from other lines of the same order."""
    return summarize_date_validity(Model.open(spark, data_dir).bronze(SALES))


def sales_date_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order lines, filling rejected dates from other lines of the same order where unambiguous."""
    return with_recovered_dates(Model.open(spark, data_dir).silver(SALES))


def code_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct raw values of each coded column with their mapped labels."""
    bronze = Model.open(spark, data_dir).bronze
    by_column = {
        column: profile_code_values(bronze(source), column)
        for column, source in CODED_COLUMNS.items()
    }
    return union_labelled("column_name", by_column)


def customer_source_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer numbers that are missing from the CRM or ERP, or have conflicting attributes."""
    return find_source_mismatches(
        *map(Model.open(spark, data_dir).silver, (CUSTOMERS, PERSONS, LOCATIONS))
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly line counts and revenue across bronze, silver and gold."""
    model = Model.open(spark, data_dir)
    return monthly_totals_by_layer(
        model.bronze(SALES), model.silver(SALES), model.fact_sales
    )


def silver_draft_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each silver table that differ between the current and legacy rules."""
    model = Model.open(spark, data_dir)
    by_table = {
        name: compare_rules(
            name, model.bronze(name), model.run_time, CURRENT_RULES, DRAFT_RULES
        )
        for name in SOURCES
    }
    return union_labelled("table_name", by_table)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values, blanks and padding in every source column to help choose cleaning rules."""
    model = Model.open(spark, data_dir)
    return profile_columns({name: model.bronze(name) for name in SOURCES})


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines whose cleaned price is far from the product's median price for the year."""
    return find_price_outliers(Model.open(spark, data_dir).silver(SALES))
