"""Order line quality checks: quarantine, repair audits and price outlier detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    isnull,
    least,
    length,
    when,
    year,
    zeroifnull,
)

from smelthouse.functions.amounts import (
    expected_amount,
    repair_amount,
    repair_price,
    total,
)
from smelthouse.functions.dates import int_to_date
from smelthouse.functions.text import is_blank, concat_true_condition_names
from smelthouse.operators.frames import with_column_no_pushdown
from smelthouse.operators.joins import lookup
from smelthouse.operators.ordering import exact_percentiles
from smelthouse.plans.silver import SALES_DATES, SILVER_COLUMNS
from smelthouse.sources.schemas import SALES
from smelthouse.storage.scratch import checkpoint
from smelthouse.storage.table import Table
from smelthouse.storage.warehouse import Warehouse


def quarantine_reasons() -> Column:
    """Return the comma-separated names of the checks a silver order line fails, or an empty string if valid."""
    return concat_true_condition_names(
        {
            "no_order": is_blank(col("sls_ord_num")),
            "no_product": is_blank(col("sls_prd_key")),
            "no_customer": isnull("sls_cust_id"),
            "no_order_date": isnull("sls_order_dt"),
            "date_order": least("sls_ship_dt", "sls_due_dt") < col("sls_order_dt"),
            "no_quantity": zeroifnull("sls_quantity") == 0,
            "no_amount": isnull("sls_sales"),
            "bad_price": zeroifnull("sls_price") <= 0,
        }
    )


def quarantine_invalid_lines(
    warehouse: Warehouse, sales: DataFrame
) -> tuple[Table, Table]:
    """Overwrite the accepted and quarantined order line tables. Neither is published until both are written."""
    columns = SILVER_COLUMNS[SALES]
    accepted_table = warehouse.table("silver", "accepted_order_lines", columns)
    quarantine_table = warehouse.table(
        "quarantine", SALES, {**columns, "reasons": "string"}
    )
    checked_lines = with_column_no_pushdown(sales, "reasons", quarantine_reasons())
    staged = accepted_table.stage(checked_lines.where("reasons = ''").drop("reasons"))
    quarantine_table.replace(checked_lines.where("reasons != ''"))
    accepted_table.publish(staged)
    return accepted_table, quarantine_table


def summarize_repairs(raw_sales: DataFrame) -> DataFrame:
    """Return line counts and revenue before and after repair for each combination of amount and price errors."""
    amount, quantity, price = measures = (
        col("sls_sales"),
        col("sls_quantity"),
        col("sls_price"),
    )
    expected = expected_amount(quantity, price)
    clean_amount = repair_amount(*measures)

    def classify_error(value: Column) -> Column:
        return when(value.isNull(), "missing").when(value <= 0, "not_positive")

    sales_case = (
        classify_error(amount)
        .when(expected.isNull(), "unchecked")
        .when(amount != expected, "mismatch")
    )
    is_unresolved = clean_amount.isNull() | (zeroifnull(repair_price(*measures)) <= 0)
    return raw_sales.groupBy(
        sales_case.otherwise("ok").alias("sales_case"),
        classify_error(price).otherwise("ok").alias("price_case"),
    ).agg(
        count("*").alias("line_count"),
        total(amount).alias("raw_amount"),
        total(clean_amount).alias("clean_amount"),
        count_if(is_unresolved).alias("unresolved_lines"),
    )


def summarize_date_validity(raw_sales: DataFrame) -> DataFrame:
    """Return the line count, min and max raw value, and recoverable count per date column and validation result.

    A rejected date is recoverable if its order has exactly one distinct valid date in that column.
    """
    group_keys = ["column_name", "verdict"]
    dates = raw_sales.unpivot("sls_ord_num", list(SALES_DATES), "column_name", "digits")
    classified = dates.withColumn("verdict", _classify_date(col("digits")))
    summary = classified.groupBy(*group_keys).agg(
        count("*").alias("line_count"),
        F.min("digits").alias("smallest"),
        F.max("digits").alias("largest"),
    )

    parsed_dates = {name: int_to_date(col(name)) for name in SALES_DATES}
    consistent_columns = array(
        *(when(F.min(day) == F.max(day), name) for name, day in parsed_dates.items())
    )
    orders = raw_sales.groupBy("sls_ord_num").agg(consistent_columns.alias("agreed"))
    rejected = (
        classified.where("verdict != 'valid'")
        .groupBy("sls_ord_num", *group_keys)
        .count()
    )
    recoverable = (
        rejected.join(orders, "sls_ord_num")
        .where(array_contains("agreed", col("column_name")))
        .groupBy(*group_keys)
        .agg(F.sum("count").alias("recoverable_lines"))
    )
    return summary.join(recoverable, group_keys, "left").fillna(0, "recoverable_lines")


def find_price_outliers(
    sales: DataFrame, factor: int = 3, min_lines: int = 10
) -> DataFrame:
    """Find lines priced more than `factor` times above or below the exact median for their product and year.

    Products with fewer than `min_lines` priced lines in a year are skipped. Outliers are detected on distinct
    prices, so the lines are joined only to the small set of outlier prices.
    """
    keys = ["sls_prd_key", "order_year"]
    price = col("sls_price")
    median = col("median_price")
    lines = sales.select("sls_ord_num", "sls_prd_key", "sls_order_dt", price)
    lines = with_column_no_pushdown(
        lines, "order_year", when(price > 0, year("sls_order_dt"))
    )
    histogram = checkpoint(
        lines.dropna(subset=keys)
        .groupBy(*keys, price)
        .agg(count("*").alias("group_lines"))
    )
    medians = exact_percentiles(
        histogram, keys, "sls_price", "group_lines", {"median_price": 50}
    )
    eligible_medians = medians.where(col("group_lines") >= min_lines).select(
        *keys, median, "group_lines"
    )
    prices = lookup(histogram.drop("group_lines"), eligible_medians, keys, "inner")
    outliers = prices.where((price > median * factor) | (price * factor < median))
    return lookup(lines, outliers, [*keys, "sls_price"], "inner").drop("order_year")


def _classify_date(raw_date: Column) -> Column:
    return (
        when(int_to_date(raw_date).isNotNull(), "valid")
        .when(raw_date.isNull(), "missing")
        .when(raw_date == 0, "zero")
        .when(length(raw_date.cast("string")) != 8, "wrong_length")
        .otherwise("not_a_date")
    )
