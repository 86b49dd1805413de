"""Checks on the join keys between sources."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnull,
    least,
    lit,
    nullif,
)

from smelthouse.functions.amounts import total
from smelthouse.functions.codes import UNKNOWN
from smelthouse.operators.frames import union_all, union_labelled


def find_orphan_keys(lines: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return line count, revenue and order date range for each `key` value missing from `dimension`, including null.

    Uses a union and an aggregation instead of a join, so no task holds all dimension keys, tasks can spill under
    memory pressure, and partial aggregation reduces a hot key to one row per task.
    """
    dimension_keys = dimension.select(key, lit(True).alias("is_known")).dropna(
        subset=key
    )
    combined = union_all(
        [lines.select(key, "sales_amount", "order_date"), dimension_keys]
    )
    per_key = combined.groupBy(key).agg(
        col(key).cast("string").alias("missing_key"),
        count("*").alias("line_count"),
        total("sales_amount").alias("sales_amount"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.max("is_known").alias("is_known"),
    )
    return per_key.where(isnull("is_known")).drop(key, "is_known")


def join_fan_out(left_keys: DataFrame, right_keys: DataFrame) -> DataFrame:
    """Return duplicate right-side join keys and how many rows each would add. Both inputs must have one column."""

    def count_by_key(keys: DataFrame, count_column: str) -> DataFrame:
        return (
            keys.toDF("key_value")
            .dropna()
            .groupBy("key_value")
            .agg(count("*").alias(count_column))
        )

    duplicate_keys = count_by_key(right_keys, "right_rows").where("right_rows > 1")
    key_counts = duplicate_keys.join(
        count_by_key(left_keys, "left_rows"), "key_value", "left"
    ).fillna(0, "left_rows")
    return key_counts.withColumn(
        "extra_rows", col("left_rows") * (col("right_rows") - 1)
    )


def find_source_mismatches(
    customers: DataFrame, persons: DataFrame, locations: DataFrame
) -> DataFrame:
    """Find customer numbers that are missing from any of the three silver tables or have conflicting attributes."""
    sources = {
        "crm_rows": customers.select(
            col("cst_key").alias("cid"), col("cst_gndr").alias("gen")
        ),
        "person_rows": persons,
        "location_rows": locations,
    }
    conflict_columns = {
        "gender_conflict": nullif("gen", lit(UNKNOWN)),
        "birth_date_conflict": col("bdate"),
        "country_conflict": nullif("cntry", lit(UNKNOWN)),
    }
    records = union_labelled("source", sources).dropna(subset="cid")
    per_customer = records.groupBy(col("cid").alias("customer_number")).agg(
        *(count_if(col("source") == name).alias(name) for name in sources),
        *(
            _has_conflicting_values(values).alias(name)
            for name, values in conflict_columns.items()
        ),
    )
    return per_customer.where((least(*sources) == 0) | greatest(*conflict_columns))


def _has_conflicting_values(values: Column) -> Column:
    """Check whether a group has multiple distinct non-null values. Comparing min and max avoids a distinct count."""
    return ~F.min(values).eqNullSafe(F.max(values))
