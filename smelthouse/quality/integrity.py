"""Integrity checks that a star schema should pass before analysts use it."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, when

from smelthouse.functions.amounts import total
from smelthouse.operators.frames import union_all
from smelthouse.sources.schemas import Columns

CHECK_COLUMNS: Columns = {
    "check_name": "string",
    "checked_rows": "bigint",
    "failed_rows": "bigint",
    "passed": "boolean",
}
MAX_FAILURE_RATE = Decimal("0.05")
AMOUNT_TOLERANCE = Decimal("0.01")


def check_star(
    customers: DataFrame,
    products: DataFrame,
    fact: DataFrame,
    max_failure_rate: Decimal = MAX_FAILURE_RATE,
) -> DataFrame:
    """Return one row per integrity check, scanning each table once. Failures are reported, not raised."""
    amount_diff = F.abs(col("sales_amount") - col("quantity") * col("price"))
    fact_checks = {
        "product_missing": isnull("product_key"),
        "customer_missing": isnull("customer_key"),
        "order_date_missing": isnull("order_date"),
        "shipped_before_order": col("shipping_date") < col("order_date"),
        "amount_mismatch": amount_diff > AMOUNT_TOLERANCE,
    }
    results = union_all(
        [
            _check_dimension(customers, "customer_number", {}),
            _check_dimension(
                products, "product_number", {"category_missing": isnull("category")}
            ),
            _aggregate_check_results(
                fact,
                F.count("*"),
                {
                    name: count_if(is_invalid)
                    for name, is_invalid in fact_checks.items()
                },
            ),
        ]
    )
    return results.withColumn(
        "passed", col("failed_rows") <= col("checked_rows") * max_failure_rate
    )


def _check_dimension(
    dimension: DataFrame, natural_key: str, checks: Mapping[str, Column]
) -> DataFrame:
    """Run the row-level `checks`, plus a uniqueness check that fails every row with a duplicate natural key."""
    per_key = dimension.groupBy(natural_key).agg(
        F.count("*").alias("rows"),
        *(count_if(is_invalid).alias(name) for name, is_invalid in checks.items()),
    )
    duplicate_count = when(isnotnull(natural_key) & (col("rows") > 1), col("rows"))
    failed_counts = {
        f"{natural_key}_repeated": total(duplicate_count),
        **{name: total(name) for name in checks},
    }
    return _aggregate_check_results(per_key, total("rows"), failed_counts)


def _aggregate_check_results(
    df: DataFrame, row_count: Column, failed_counts: Mapping[str, Column]
) -> DataFrame:
    counts = df.agg(
        row_count.alias("checked_rows"),
        *(count.alias(name) for name, count in failed_counts.items()),
    )
    results = counts.unpivot(
        "checked_rows", list(failed_counts), "check_name", "failed_rows"
    )
    return results.select("check_name", "checked_rows", "failed_rows")
