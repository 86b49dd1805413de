"""SCD Type 2 customer history and customer dimension diffs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct, when

from smelthouse.functions.text import concat_true_condition_names
from smelthouse.operators.joins import lookup_as_of
from smelthouse.operators.periods import build_change_periods
from smelthouse.operators.ranking import first_per_key
from smelthouse.plans.silver import (
    CUSTOMER_ATTRIBUTES,
    customer_columns,
    customer_precedence,
)

TRACKED_COLUMNS = (
    "customer_number",
    "first_name",
    "last_name",
    "marital_status",
    "gender",
    "birth_date",
    "country",
)


def build_customer_versions(records: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions, one per period of unchanged cleaned attributes. Undated records are dropped."""
    dedup_keys = ["cst_id", "cst_create_date"]
    daily_records = first_per_key(
        records.dropna(subset=dedup_keys), dedup_keys, customer_precedence()
    )
    return build_change_periods(
        daily_records.select(*customer_columns()),
        ["cst_id"],
        "cst_create_date",
        CUSTOMER_ATTRIBUTES,
    )


def with_customer_as_of(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """As-of join each silver order line to the customer version valid on its order date, if any."""
    lines = sales.select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_sales"
    )
    version_lookup = versions.withColumnsRenamed(
        {"cst_id": "sls_cust_id", "valid_from": "sls_order_dt"}
    )
    return lookup_as_of(
        lines, version_lookup.drop("valid_to"), ["sls_cust_id"], "sls_order_dt"
    )


def diff_customer_dimensions(old_dim: DataFrame, new_dim: DataFrame) -> DataFrame:
    """Return customers inserted or updated in `new_dim`, with changed column names and old and new surrogate keys."""

    def select_tracked_columns(dimension: DataFrame, alias: str) -> DataFrame:
        key = col("customer_key").alias(f"{alias}_key")
        return dimension.select(
            "customer_id", key, struct(*TRACKED_COLUMNS).alias(alias)
        )

    is_new = isnull("old_key")
    change_flags = {
        name: ~is_new & ~col(f"old.{name}").eqNullSafe(col(f"new.{name}"))
        for name in TRACKED_COLUMNS
    }
    joined = select_tracked_columns(new_dim, "new").join(
        select_tracked_columns(old_dim, "old"), "customer_id", "left"
    )
    return joined.select(
        "customer_id",
        when(is_new, "insert").otherwise("update").alias("change_type"),
        concat_true_condition_names(change_flags).alias("changed_columns"),
        "old_key",
        "new_key",
    ).where(is_new | (col("changed_columns") != ""))
