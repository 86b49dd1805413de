"""Row-level lineage from fact rows to source file lines, so incorrect values can be fixed at the source.

Every bronze row is stored with its `origin`: a file name and line number. Origins are propagated through the same
silver and gold transformations as the data, and serve as the final tiebreaker.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, isnull, struct

from smelthouse.functions.text import normalize_case
from smelthouse.operators.joins import Dimension, lookup, lookup_dimensions
from smelthouse.operators.ranking import first_per_key
from smelthouse.plans import silver
from smelthouse.plans.gold import current_versions, with_customer_key
from smelthouse.plans.silver import Rules
from smelthouse.plans.stored_rules import loaded_rules
from smelthouse.session import run_concurrently
from smelthouse.sources import delimited
from smelthouse.sources.delimited import STANDARD, Dialect, SourceFiles
from smelthouse.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    LOCATIONS,
    PERSONS,
    PRODUCTS,
    SALES,
    SOURCES,
    Columns,
)
from smelthouse.storage.table import Table
from smelthouse.storage.warehouse import TableReader, Warehouse

LINEAGE_COLUMNS: Columns = {
    **{
        f"{source}_origin": "string"
        for source in ("sales", "product", "category", "customer", "person", "location")
    },
    "order_number": "string",
    "customer_key": "bigint",
    "sales_amount": "bigint",
}


def publish_lineage(
    warehouse: Warehouse,
    files: SourceFiles,
    run_time: datetime,
    dialect: Dialect = STANDARD,
) -> Table:
    """Overwrite the lineage table with one row for each fact row that a refresh from `files` would produce.

    Each origin is formatted as `file_name:line_no`, or is null if no row from that source matched.
    """

    def load_with_origin(name: str) -> DataFrame:
        lines = delimited.read_numbered_lines(
            warehouse.spark, delimited.path_of(files, name), dialect
        )
        columns = delimited.typed_columns(SOURCES[name], dialect)
        df = delimited.split_fields(lines, dialect).select(
            *columns, struct("file_name", "line_no").alias("origin")
        )
        return warehouse.table("bronze", f"{name}_with_origin").replace(df).read()

    bronze = dict(
        zip(
            SOURCES,
            run_concurrently(
                warehouse.spark, *(partial(load_with_origin, name) for name in SOURCES)
            ),
        )
    ).get
    rules = loaded_rules(warehouse)
    order_lines = (
        bronze(SALES)
        .select(*silver.sales_columns(rules), "origin")
        .select(
            _format_origin("origin").alias("sales_origin"),
            col("sls_ord_num").alias("order_number"),
            col("sls_sales").alias("sales_amount"),
            normalize_case("sls_prd_key", rules.ignore_case).alias("product_number"),
            col("sls_cust_id").alias("customer_id"),
        )
    )
    dimensions = Dimension.of_each(
        _products(bronze, rules), _customers(bronze, run_time, rules)
    )
    lineage_df = lookup_dimensions(
        order_lines, dict(zip(("product_number", "customer_id"), dimensions))
    )
    return warehouse.table("audit", "fact_lineage", LINEAGE_COLUMNS).replace(
        lineage_df.select(*LINEAGE_COLUMNS)
    )


def _products(bronze: TableReader, rules: Rules) -> DataFrame:
    current_df = current_versions(
        silver.with_version_end_dates(bronze(PRODUCTS), rules, then_by=["origin"])
    )
    category_id, product_number = (
        normalize_case(part, rules.ignore_case) for part in silver.split_product_key()
    )
    products = current_df.select(
        category_id, product_number, _format_origin("origin")
    ).toDF("id", "product_number", "product_origin")
    categories = bronze(CATEGORIES).select(
        normalize_case("id", rules.ignore_case), _format_origin("origin")
    )
    return lookup(products, categories.toDF("id", "category_origin"), ["id"]).drop("id")


def _customers(bronze: TableReader, run_time: datetime, rules: Rules) -> DataFrame:
    def get_first_origins(
        df: DataFrame, alias: str, *order_by: Column | str
    ) -> DataFrame:
        origin = F.min(struct(*order_by, "origin"))["origin"]
        return df.groupBy(normalize_case("cid", rules.ignore_case).alias("number")).agg(
            _format_origin(origin).alias(alias)
        )

    records = bronze(CUSTOMERS).where(rules.accepts_customer_id())
    deduplicated_df = first_per_key(
        records, ["cst_id"], [*silver.customer_precedence(), "origin"]
    )
    customers = deduplicated_df.select(
        "cst_id", normalize_case("cst_key", rules.ignore_case), _format_origin("origin")
    )
    customers = with_customer_key(
        customers.toDF("customer_id", "number", "customer_origin")
    )
    persons = bronze(PERSONS).select(*silver.person_columns(run_time, rules), "origin")
    locations = bronze(LOCATIONS).select(*silver.location_columns(rules), "origin")
    erp_origins = get_first_origins(
        persons, "person_origin", isnull("bdate"), "bdate", "gen"
    )
    erp_origins = erp_origins.join(
        get_first_origins(locations, "location_origin", "cntry"), "number", "full"
    )
    return lookup(customers, erp_origins, ["number"]).drop("number")


def _format_origin(origin: Column | str) -> Column:
    origin = col(origin) if isinstance(origin, str) else origin
    return concat_ws(":", origin["file_name"], origin["line_no"])
