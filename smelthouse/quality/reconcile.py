"""Reconciliation across warehouse layers and between sets of cleaning rules."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from smelthouse.functions.amounts import total
from smelthouse.functions.dates import int_to_date, month_start
from smelthouse.operators.frames import union_all
from smelthouse.plans.silver import ROW_WISE_SOURCES, Rules, clean, row_wise_columns


def monthly_totals_by_layer(
    raw_sales: DataFrame, sales: DataFrame, fact: DataFrame
) -> DataFrame:
    """Return line counts and revenue per order month, computed independently from bronze, silver and gold."""

    def select_measures(
        df: DataFrame, order_date: Column | str, **measures: Column
    ) -> DataFrame:
        return df.select(month_start(order_date), *measures.values()).toDF(
            "order_month", *measures
        )

    one, amount = lit(1), col("sales_amount")
    unmatched = when(isnull("product_key") | isnull("customer_key"), amount)
    combined = union_all(
        [
            select_measures(
                raw_sales,
                int_to_date(col("sls_order_dt")),
                source_lines=one,
                bronze_amount=col("sls_sales"),
            ),
            select_measures(sales, "sls_order_dt", silver_amount=col("sls_sales")),
            select_measures(
                fact,
                "order_date",
                gold_lines=one,
                gold_amount=amount,
                unmatched_amount=unmatched,
            ),
        ]
    )
    sum_columns = [
        "source_lines",
        "gold_lines",
        "bronze_amount",
        "silver_amount",
        "gold_amount",
        "unmatched_amount",
    ]
    return combined.groupBy("order_month").agg(
        *(total(name).alias(name) for name in sum_columns)
    )


def compare_rules(
    name: str, raw: DataFrame, run_time: datetime, current: Rules, draft: Rules
) -> DataFrame:
    """Return one row with a silver table's row count under each rule set and the number of rows unique to each.

    Duplicates are matched one to one, as in `EXCEPT ALL`: three copies compared with one give a difference of two.
    """
    if name in ROW_WISE_SOURCES:
        rows = _compare_row_wise(
            raw,
            *(struct(*row_wise_columns(name, run_time, r)) for r in (current, draft))
        )
    else:
        rules_by_side = {"in_current": current, "in_draft": draft}
        rows = union_all(
            clean(name, raw, run_time, rules).select(
                struct("*").alias("row"), lit(1).alias(side)
            )
            for side, rules in rules_by_side.items()
        )
    row_counts = rows.groupBy("row").agg(
        total("in_current").alias("current"), total("in_draft").alias("draft")
    )
    count_diff = col("current") - col("draft")
    return row_counts.agg(
        total("current").alias("current_rows"),
        total("draft").alias("draft_rows"),
        total(greatest(count_diff, lit(0))).alias("only_current"),
        total(greatest(-count_diff, lit(0))).alias("only_draft"),
    )


def _compare_row_wise(raw: DataFrame, current: Column, draft: Column) -> DataFrame:
    """Emit both versions of each row. Identical versions are replaced with null to avoid shuffling their values."""

    def tag_row(side: str, in_current: int, in_draft: int) -> Column:
        row = when(col("current") != col("draft"), col(side))
        return struct(
            row.alias("row"),
            lit(in_current).alias("in_current"),
            lit(in_draft).alias("in_draft"),
        )

    row_pairs = raw.select(current.alias("current"), draft.alias("draft"))
    return row_pairs.select(
        inline(array(tag_row("current", 1, 0), tag_row("draft", 0, 1)))
    )
