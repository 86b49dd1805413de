"""Consolidate the main office and a branch, which share some customers, products and categories, into one warehouse."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from smelthouse.functions.text import normalize_case
from smelthouse.operators.frames import union_labelled
from smelthouse.operators.joins import lookup
from smelthouse.plans.gold import (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_SALES,
    GOLD_COLUMNS,
    FactKeys,
    with_lookup_flags,
)
from smelthouse.plans.refresh import refresh
from smelthouse.plans.silver import (
    Rules,
    erp_customer_number,
    sales_columns,
    split_product_key,
)
from smelthouse.plans.stored_rules import rules_for_loading
from smelthouse.session import run_concurrently
from smelthouse.sources.delimited import (
    STANDARD,
    Dialect,
    SourceFiles,
    path_of,
    read_delimited,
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
from smelthouse.storage.scratch import checkpoint
from smelthouse.storage.table import Table
from smelthouse.storage.warehouse import TableReader, Warehouse


def consolidate_offices(
    warehouse: Warehouse,
    read_main: TableReader,
    branch_files: SourceFiles,
    run_time: datetime | None = None,
    dialect: Dialect = STANDARD,
) -> Table:
    """Refresh the warehouse from the main office's raw tables and a branch's files, and return `fact_by_office`.

    All main office rows and all order lines are kept. Any other branch row whose key also exists in the main office
    is quarantined in `quarantine/branch_<source>`. The main office is therefore the system of record for shared keys,
    and an order line from either office may match the other's customers and products.
    """
    spark, rules = warehouse.spark, rules_for_loading(warehouse)
    business_keys = _shared_keys(rules)

    def load_branch_source(name: str) -> DataFrame:
        branch_df = read_delimited(
            spark, path_of(branch_files, name), SOURCES[name], dialect
        )
        quarantine_table = warehouse.table(
            "quarantine", f"branch_{name}", SOURCES[name]
        )
        if name not in business_keys:
            quarantine_table.clear()
            return branch_df
        join_key = normalize_case(business_keys[name], rules.ignore_case).alias("_key")
        main_keys = (
            read_main(name)
            .select(join_key)
            .distinct()
            .withColumn("_is_known", lit(True))
        )
        flagged_df = checkpoint(
            lookup(branch_df.select("*", join_key), main_keys, ["_key"])
        )
        quarantine_table.replace(flagged_df.where("_is_known").select(*SOURCES[name]))
        return flagged_df.where("_is_known IS NULL").select(*SOURCES[name])

    branch_dfs = dict(
        zip(
            SOURCES,
            run_concurrently(
                spark, *(partial(load_branch_source, name) for name in SOURCES)
            ),
        )
    )
    raw_lines = union_labelled(
        "origin", {"main": read_main(SALES), "branch": branch_dfs[SALES]}
    )
    order_lines = raw_lines.select(*sales_columns(rules), "origin")
    office_fact_table, staged_version = fact_by_office(warehouse), None

    def read_combined(name: str) -> DataFrame:
        return read_main(name).unionByName(branch_dfs[name])

    def build_fact(read_table: TableReader, rules: Rules) -> DataFrame:
        """Look up surrogate keys once: stage the per-office fact, then derive the sales fact by dropping `origin`."""
        nonlocal staged_version
        fact_keys = FactKeys(
            read_table(DIM_PRODUCTS),
            read_table(DIM_CUSTOMERS),
            ignore_case=rules.ignore_case,
        )
        staged_version = office_fact_table.stage(fact_keys.fact_of(order_lines))
        fact_df = office_fact_table.read(version=staged_version).drop("origin")
        return with_lookup_flags(
            fact_df, read_table(DIM_PRODUCTS), ignore_case=rules.ignore_case
        )

    refresh(
        warehouse, read_combined, run_time, silver_at_once=True, build_fact=build_fact
    )
    office_fact_table.publish(staged_version)
    return office_fact_table


def fact_by_office(warehouse: Warehouse) -> Table:
    """Return the consolidated fact table, which includes each order line's `origin`: 'main' or 'branch'."""
    return warehouse.table(
        "gold", "fact_sales_by_office", {**GOLD_COLUMNS[FACT_SALES], "origin": "string"}
    )


def _shared_keys(rules: Rules) -> Mapping[str, Column]:
    return {
        CUSTOMERS: col("cst_id").cast("string"),
        PRODUCTS: split_product_key()[1],
        PERSONS: erp_customer_number(PERSONS, rules),
        LOCATIONS: erp_customer_number(LOCATIONS, rules),
        CATEGORIES: col("id"),
    }
