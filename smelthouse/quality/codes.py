"""Profiling of raw values in coded columns, used to find unmapped codes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from smelthouse.plans.silver import label_of
from smelthouse.sources.schemas import CUSTOMERS, LOCATIONS, PERSONS, PRODUCTS

CODED_COLUMNS = {
    "cst_marital_status": CUSTOMERS,
    "cst_gndr": CUSTOMERS,
    "prd_line": PRODUCTS,
    "gen": PERSONS,
    "cntry": LOCATIONS,
}


def profile_code_values(raw: DataFrame, column: str) -> DataFrame:
    """Return each distinct raw value of a coded column with its label, row count and share of all rows."""
    total_rows = raw.agg(count("*")).scalar()
    value_counts = raw.groupBy(column).agg(count("*").alias("row_count"))
    return value_counts.select(
        col(column).alias("raw_value"),
        label_of(column).alias("label"),
        "row_count",
        (col("row_count") / total_rows).alias("row_share"),
    )
