"""Jobs that load the layers from a folder of extracts. Each writes to the `target` warehouse or a scratch one."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, floor, isnull, when, zeroifnull

from smelthouse.functions.amounts import total
from smelthouse.functions.codes import fill_unknown
from smelthouse.operators.frames import union_labelled
from smelthouse.operators.joins import lookup
from smelthouse.operators.profile import profile_columns
from smelthouse.plans import gold
from smelthouse.plans.bronze import WARNING_COLUMNS, export_warnings
from smelthouse.plans.erasure import (
    erase_customers,
    erasure_log,
    find_inactive_customers,
)
from smelthouse.plans.gold import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES, GOLD_COLUMNS
from smelthouse.plans.lineage import publish_lineage
from smelthouse.plans.model import SNAPSHOT_TIME, Model, StoredModel
from smelthouse.plans.refresh import (
    DAMAGED_LINES,
    load_bronze,
    load_gold,
    load_silver,
    refresh,
)
from smelthouse.plans.runs import TOTAL, report_table
from smelthouse.plans.silver import (
    CASE_INSENSITIVE_RULES,
    CURRENT_RULES,
    SILVER_COLUMNS,
    label_of,
)
from smelthouse.plans.stored_rules import set_rules
from smelthouse.plans.views import VIEW_LAYER, WIDE_SALES, define_star_views
from smelthouse.session import run_concurrently
from smelthouse.sources.delimited import STANDARD, VERBATIM, Dialect, read_delimited
from smelthouse.sources.exports import restore_files
from smelthouse.sources.extracts import read_extract
from smelthouse.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    EXPORT_LINES,
    LOCATIONS,
    PERSONS,
    PRODUCTS,
    SALES,
    SOURCES,
)
from smelthouse.storage.scratch import checkpoint
from smelthouse.storage.warehouse import Warehouse


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all layers from the exported files, and return the fact table with attributes of both dimensions."""
    model = StoredModel(_build_refreshed_warehouse(spark, data_dir))
    return gold.denormalize_fact(
        model.fact_sales,
        model.dim_products.select("product_key", "product_number", "category"),
        model.dim_customers.select(
            "customer_key", "customer_id", "gender", "birth_date", "country"
        ),
    )


def refresh_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all layers from the exported files, and return each table's row count and data quality metrics."""
    steps = (
        report_table(_build_refreshed_warehouse(spark, data_dir))
        .read()
        .where(col("table_name") != TOTAL)
    )
    quality_metrics = (
        col("findings")[name].alias(name)
        for name in (DAMAGED_LINES, *gold.LOOKUP_FLAGS)
    )
    return steps.select("layer", "table_name", "rows_written", *quality_metrics)


def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exported files of all sources, and count rows, nulls and distinct values of each column."""
    warehouse = Warehouse.scratch(spark)
    load_bronze(warehouse, restore_files(read_extract(spark, data_dir, EXPORT_LINES)))
    profile = profile_columns(
        {name: warehouse.table("bronze", name).read() for name in SOURCES}
    )
    return profile.select(
        "table_name", "column_name", "row_count", "null_count", "distinct_count"
    )


def bronze_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exported order line files into a typed table without cleaning. Dates remain integers."""
    return _publish_bronze(spark, data_dir, SALES)


def bronze_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exported customer files into a typed table, leaving string values unchanged."""
    return _publish_bronze(spark, data_dir, CUSTOMERS)


def bronze_load_verbatim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the person files, preserving carriage returns and empty strings, and add the resulting gender label."""
    return _publish_bronze(spark, data_dir, PERSONS, VERBATIM).withColumn(
        "gen_label", label_of("gen")
    )


def bronze_load_warnings(
    spark: SparkSession, data_dir: str, target: str = ""
) -> DataFrame:
    """Write malformed export lines to an audit table for the data provider to correct, and return them."""
    table = Warehouse.for_results(spark, data_dir, target).table(
        "audit", "load_warnings", WARNING_COLUMNS
    )
    return table.replace(
        export_warnings(read_extract(spark, data_dir, EXPORT_LINES))
    ).read()


def silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the silver layer and return its run report, with durations in whole seconds."""
    model = Model.of_extracts(spark, data_dir)
    report = load_silver(Warehouse.scratch(spark), model.run_time, bronze=model.bronze)
    count_columns = ["rows_read", "rows_written", "rows_rejected"]
    return report.select(
        "step_no",
        "table_name",
        *count_columns,
        "status",
        floor("seconds").alias("seconds"),
    )


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest record for each customer, with names trimmed and codes mapped to labels."""
    return _publish_silver(spark, data_dir, CUSTOMERS)


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the product history, with split keys, product line labels and validity periods."""
    return _publish_silver(spark, data_dir, PRODUCTS)


def silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the order lines, with parsed dates and corrected amounts and prices."""
    return _publish_silver(spark, data_dir, SALES)


def silver_erp_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ERP persons, with id prefixes and future birth dates removed and gender values standardized."""
    return _publish_silver(spark, data_dir, PERSONS)


def silver_erp_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ERP locations, with ids normalized and country codes mapped to names."""
    return _publish_silver(spark, data_dir, LOCATIONS)


def silver_erp_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the category list unchanged."""
    return _publish_silver(spark, data_dir, CATEGORIES)


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customer dimension: one row and one surrogate key per customer, from CRM and ERP data."""
    table = Warehouse.scratch(spark).table(
        "gold", DIM_CUSTOMERS, GOLD_COLUMNS[DIM_CUSTOMERS]
    )
    return table.replace(Model.of_extracts(spark, data_dir).dim_customers).read()


def dim_customers_ignore_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension, emulating a case-insensitive database collation."""
    return Model.of_extracts(spark, data_dir, CASE_INSENSITIVE_RULES).dim_customers


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the product dimension: current versions with their categories and a surrogate key."""
    table = Warehouse.scratch(spark).table(
        "gold", DIM_PRODUCTS, GOLD_COLUMNS[DIM_PRODUCTS]
    )
    return table.replace(Model.of_extracts(spark, data_dir).dim_products).read()


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the gold layer and return its fact table: every order line with its product and customer key."""
    warehouse = Warehouse.scratch(spark)
    load_gold(warehouse, silver=Model.of_extracts(spark, data_dir).silver)
    return warehouse.table("gold", FACT_SALES).read()


def fact_sales_ignore_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table with product id and category, emulating a case-insensitive database collation."""
    model = Model.of_extracts(spark, data_dir, CASE_INSENSITIVE_RULES)
    dimensions = run_concurrently(
        spark, lambda: model.dim_products, lambda: model.customer_keys
    )
    return gold.FactKeys(
        *dimensions, ["product_id", "category"], ignore_case=True
    ).fact_of(model.silver(SALES))


def sales_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver, define the star schema as views over it, and read them as one wide table."""
    model = Model.of_extracts(spark, data_dir)
    warehouse = Warehouse.scratch(spark).with_session_views()
    load_silver(warehouse, model.run_time, bronze=model.bronze, at_once=True)
    define_star_views(warehouse)
    return spark.table(warehouse.sql_name(VIEW_LAYER, WIDE_SALES))


def warehouse_case_switch(
    spark: SparkSession, data_dir: str, target: str = ""
) -> DataFrame:
    """Compare revenue by category and country before and after switching a warehouse to case-insensitive matching."""
    model = Model.of_extracts(spark, data_dir)
    warehouse = Warehouse.for_results(spark, data_dir, target)
    refresh(
        warehouse,
        model.bronze,
        model.run_time,
        rules=CURRENT_RULES,
        silver_at_once=True,
    )
    define_star_views(warehouse.with_session_views())
    snapshots = {"before": _revenue_in_views(Warehouse(spark, warehouse.location))}

    set_rules(warehouse, CASE_INSENSITIVE_RULES)
    refresh(
        Warehouse(spark, warehouse.location),
        model.bronze,
        model.run_time,
        silver_at_once=True,
    )
    snapshots["after"] = _revenue_in_views(Warehouse(spark, warehouse.location))

    metrics = (
        total(when(col("side") == side, col(name))).alias(f"{name}_{side}")
        for name in ("lines", "no_product", "amount")
        for side in snapshots
    )
    return (
        union_labelled("side", snapshots).groupBy("category", "country").agg(*metrics)
    )


def customer_erasure(
    spark: SparkSession,
    data_dir: str,
    inactive_before: date = date(2023, 1, 1),
    target: str = "",
) -> DataFrame:
    """Build all layers, erase customers last active before the cutoff, and return the dimension with erasure status."""
    model = Model.of_extracts(spark, data_dir)
    warehouse = Warehouse.for_results(spark, data_dir, target)
    refresh(warehouse, model.bronze, model.run_time, silver_at_once=True)
    erase_customers(warehouse, find_inactive_customers(warehouse, inactive_before))
    customers = warehouse.table("gold", DIM_CUSTOMERS).read().drop("create_date")
    num_deleted = col("erp_rows_deleted")
    return lookup(customers, erasure_log(warehouse).read(), ["customer_id"]).select(
        *customers.columns,
        num_deleted.isNotNull().alias("erased"),
        zeroifnull(num_deleted).alias("erp_rows_deleted"),
    )


def fact_lineage(spark: SparkSession, data_dir: str, target: str = "") -> DataFrame:
    """Trace every fact row back to its source lines in the exported files."""
    files = restore_files(read_extract(spark, data_dir, EXPORT_LINES))
    return publish_lineage(
        Warehouse.for_results(spark, data_dir, target), files, SNAPSHOT_TIME
    ).read()


def _revenue_in_views(warehouse: Warehouse) -> DataFrame:
    sales = warehouse.spark.table(warehouse.sql_name(VIEW_LAYER, WIDE_SALES))
    grouped = sales.groupBy(
        *(fill_unknown(name).alias(name) for name in ("category", "country"))
    )
    unmatched_count = count_if(isnull("product_number"))
    metrics = grouped.agg(count("*"), unmatched_count, total("sales_amount"))
    return checkpoint(
        metrics.toDF("category", "country", "lines", "no_product", "amount")
    )


def _build_refreshed_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    refresh(
        warehouse,
        restore_files(read_extract(spark, data_dir, EXPORT_LINES)),
        SNAPSHOT_TIME,
        silver_at_once=True,
    )
    return warehouse


def _publish_bronze(
    spark: SparkSession, data_dir: str, name: str, dialect: Dialect = STANDARD
) -> DataFrame:
    folder = restore_files(read_extract(spark, data_dir, EXPORT_LINES), [name])
    df = read_delimited(spark, f"{folder}/{name}", SOURCES[name], dialect)
    return (
        Warehouse.scratch(spark).table("bronze", name, SOURCES[name]).replace(df).read()
    )


def _publish_silver(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    table = Warehouse.scratch(spark).table("silver", name, SILVER_COLUMNS[name])
    return table.replace(Model.of_extracts(spark, data_dir).silver(name)).read()
