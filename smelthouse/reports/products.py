"""Product sales reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, lit, try_divide, when

from smelthouse.functions.amounts import total
from smelthouse.operators.joins import lookup
from smelthouse.operators.ordering import with_running_total


def abc_analysis(
    lines: DataFrame, dim_products: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Compute each product's revenue, order and customer counts, and ABC class by cumulative revenue share.

    With products sorted by descending revenue, a product is in class A if the preceding products account for
    less than `a_percent` of revenue, and in B if they account for less than `b_percent`. The rest are in C,
    including products without positive revenue, whose cumulative share is null.
    """
    sales = lines.groupBy("product_number").agg(
        total("sales_amount").alias("sales_amount"),
        count_distinct("order_number").alias("order_count"),
        count_distinct("customer_id").alias("customer_count"),
    )
    products = lookup(
        dim_products.select("product_key", "product_number"), sales, ["product_number"]
    ).fillna(0)

    amount = col("sales_amount")
    preceding_revenue = col("before")
    positive_amount = when(amount > 0, amount)
    ranked, total_revenue = with_running_total(
        products, [amount.desc(), "product_key"], positive_amount, "before"
    )

    def is_in_top(percent: int):
        return (amount > 0) & (
            preceding_revenue <= (total_revenue * percent - 1) // 100
        )

    return ranked.select(
        *products.columns,
        try_divide(preceding_revenue + positive_amount, lit(total_revenue)).alias(
            "cumulative_share"
        ),
        when(is_in_top(a_percent), "A")
        .when(is_in_top(b_percent), "B")
        .otherwise("C")
        .alias("abc_class"),
    )
