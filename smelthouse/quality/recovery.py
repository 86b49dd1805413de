"""Recovery of values that cleaning could not repair but that can be inferred unambiguously from other rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    isnotnull,
    isnull,
    regexp_replace,
    when,
)

from smelthouse.functions.amounts import total
from smelthouse.functions.text import normalize_case, concat_true_condition_names
from smelthouse.operators.joins import lookup
from smelthouse.plans.silver import SALES_DATES


def with_recovered_dates(sales: DataFrame) -> DataFrame:
    """Fill null dates on silver order lines when their order has exactly one distinct date in that column.

    `recovered_columns` lists the filled columns. The lookup includes only orders with a recoverable date.
    """
    fill_columns = {f"{name}_of_order": name for name in SALES_DATES}
    fill_values = (
        when(
            (count(name) < count("*")) & (F.min(name) == F.max(name)), F.min(name)
        ).alias(alias)
        for alias, name in fill_columns.items()
    )
    orders = (
        sales.groupBy("sls_ord_num")
        .agg(*fill_values)
        .dropna(how="all", subset=list(fill_columns))
    )
    recovered = concat_true_condition_names(
        {name: isnull(name) & isnotnull(alias) for alias, name in fill_columns.items()}
    )
    dates = {name: coalesce(name, alias) for alias, name in fill_columns.items()}
    return (
        lookup(sales, orders, ["sls_ord_num"])
        .withColumns({**dates, "recovered_columns": recovered})
        .drop(*fill_columns)
    )


def find_recoverable_product_numbers(
    lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Find unknown product numbers in `lines` that match exactly one known number, ignoring case and whitespace."""
    join_key = regexp_replace(
        normalize_case("product_number", ignore_case=True), r"(?U)\s", ""
    ).alias("bare")
    candidates = products.groupBy(join_key).agg(
        F.min("product_number").alias("meant"), F.max("product_number").alias("rival")
    )
    line_totals = lines.groupBy("product_number").agg(
        count("*").alias("line_count"), total("sales_amount").alias("sales_amount")
    )
    matched = lookup(
        line_totals.select("*", join_key),
        candidates.where("meant = rival AND bare != ''"),
        ["bare"],
        "inner",
    )
    recoverable = matched.where("product_number != meant").select(
        "product_number", "meant", "line_count", "sales_amount"
    )
    return recoverable.toDF(
        "sent_number", "product_number", "line_count", "sales_amount"
    )
