"""Revenue by period, country, category and customer segment. `star` holds order lines with dimension columns."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    grouping,
    isnotnull,
    isnull,
    lag,
    lit,
    map_from_entries,
    struct,
    try_divide,
    try_element_at,
    when,
    year,
    zeroifnull,
)

from smelthouse.functions.amounts import total
from smelthouse.functions.codes import fill_unknown
from smelthouse.functions.dates import completed_years, month_sequence, month_start
from smelthouse.operators.ranking import top_per_key


def revenue_cube(star: DataFrame) -> DataFrame:
    """Compute sums and exact order and customer counts for every grouping set of year, country and category.

    Distinct counts under `cube` would shuffle every line 24 times. Instead, orders and customers are
    deduplicated per cube cell, and each is counted in only one cell of each subtotal. This makes the
    counts additive, so only the small set of aggregated cells is replicated for the subtotals.
    """
    dims = ["order_year", "country", "category"]
    measures = ["line_count", "quantity", "sales_amount"]
    id_cols = {"order_count": "order_number", "customer_count": "customer_id"}
    lines = star.withColumns({"order_year": year("order_date"), "line_count": lit(1)})
    lines = lines.withColumns(
        {name: fill_unknown(name) for name in ("country", "category")}
    )

    is_order_row = grouping("order_number") == 0
    entity_cells = lines.groupingSets(
        [[*dims, id_col] for id_col in id_cols.values()], *dims, *id_cols.values()
    ).agg(*(when(is_order_row, F.sum(name)).alias(name) for name in measures))
    lagged, first_flags = _first_per_grouping_set(
        entity_cells, dims, list(id_cols.values())
    )
    counts = [
        array(
            *(count_if(is_first & isnotnull(id_col)) for is_first in first_flags)
        ).alias(name)
        for name, id_col in id_cols.items()
    ]
    sums = [total(name).alias(name) for name in measures]
    cells = lagged.groupBy(*dims).agg(*sums, *counts)

    exploded = cells.withColumn(
        "rolled_up", explode(lit(list(range(len(first_flags)))))
    )
    keys = [
        when(
            col("rolled_up").bitwiseAND(_grouping_bit(dim, dims)) == 0, col(dim)
        ).alias(dim)
        for dim in dims
    ]
    return exploded.groupBy("rolled_up", *keys).agg(
        *sums, *(F.sum(get(n, "rolled_up")).alias(n) for n in id_cols)
    )


def monthly_by_category(
    star: DataFrame, start_date: date, end_date: date, **sums: Column
) -> DataFrame:
    """Aggregate `sums` by month for each category with sales in the date range, filling missing months with 0."""
    sales = (
        star.where(col("order_date").between(start_date, end_date))
        .groupBy(
            fill_unknown("category").alias("category"),
            month_start("order_date").alias("order_month"),
        )
        .agg(
            struct(*(measure.alias(name) for name, measure in sums.items())).alias(
                "sums"
            )
        )
    )
    sums_by_month = map_from_entries(collect_list(struct("order_month", "sums")))
    month_spine = explode(month_sequence(lit(start_date), lit(end_date)))
    dense = (
        sales.groupBy("category")
        .agg(sums_by_month.alias("months"))
        .withColumn("order_month", month_spine)
    )
    month_sums = try_element_at("months", "order_month")
    return dense.select(
        "category",
        "order_month",
        *(zeroifnull(month_sums[name]).alias(name) for name in sums),
    )


def revenue_trend(star: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Compute monthly revenue per category, with YTD total, three-month moving average and year-over-year ratio."""
    amount = col("sales_amount")
    category_window = Window.partitionBy("category").orderBy("order_month")
    ytd_window = Window.partitionBy("category", year("order_month")).orderBy(
        "order_month"
    )
    return monthly_by_category(
        star, start_date, end_date, sales_amount=total(amount)
    ).withColumns(
        {
            "year_to_date": F.sum(amount).over(ytd_window),
            "moving_average": avg(amount).over(category_window.rowsBetween(-2, 0)),
            "prior_year_ratio": try_divide(
                amount, lag(amount, 12).over(category_window)
            ),
        }
    )


def buyers_by_product_line(star: DataFrame) -> DataFrame:
    """Aggregate order lines, customers and revenue by product line, gender, marital status and age decade.

    Age is calculated as of the order date. The decade is -1 if age is unknown or the order predates the birth date.
    """
    age = completed_years("birth_date", "order_date")
    segments = star.groupBy(
        *(
            fill_unknown(name).alias(name)
            for name in ("product_line", "gender", "marital_status")
        ),
        when(age >= 0, age - age % 10).otherwise(-1).alias("age_decade"),
    ).agg(
        count("*").alias("line_count"),
        count_distinct("customer_id").alias("customer_count"),
        total("sales_amount").alias("sales_amount"),
    )
    product_line_total = F.sum("sales_amount").over(Window.partitionBy("product_line"))
    return segments.withColumn(
        "line_share", try_divide("sales_amount", product_line_total)
    )


def best_sellers(star: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` products by revenue for each country and year, excluding null product numbers."""
    group_cols = ["country", "order_year"]
    sales = (
        star.dropna(subset=["product_number", "order_date"])
        .groupBy(
            fill_unknown("country").alias("country"),
            year("order_date").alias("order_year"),
            "product_number",
        )
        .agg(
            total("sales_amount").alias("sales_amount"),
            total("quantity").alias("quantity"),
        )
    )
    ranked = top_per_key(
        sales, group_cols, [desc("sales_amount"), "product_number"], top_n, "sales_rank"
    )
    return ranked.select(
        *group_cols, "sales_rank", "product_number", "sales_amount", "quantity"
    )


def _first_per_grouping_set(
    entity_cells: DataFrame, dims: Sequence[str], id_cols: Sequence[str]
) -> tuple[DataFrame, list[Column]]:
    """Return the input with lag columns added, and one predicate per grouping ID (`rolled_up`).

    Each predicate is true for exactly one of an entity's cells in each group. Every subset of three dimensions
    is a prefix of one of their three rotations, so three sorts cover all eight grouping sets.
    """
    first_flags = {}
    for start in range(len(dims)):
        sort_cols = [*dims[start:], *dims[:start]]
        lag_col = f"previous_{start}"
        previous_cell = lag(struct(*dims)).over(
            Window.partitionBy(*id_cols).orderBy(*sort_cols)
        )
        entity_cells = entity_cells.withColumn(lag_col, previous_cell)
        grouping_id, is_first = 2 ** len(dims) - 1, isnull(lag_col)
        first_flags.setdefault(grouping_id, is_first)
        for dim in sort_cols:
            grouping_id -= _grouping_bit(dim, dims)
            is_first |= ~col(lag_col)[dim].eqNullSafe(col(dim))
            first_flags.setdefault(grouping_id, is_first)
    return entity_cells, [
        first_flags[grouping_id] for grouping_id in sorted(first_flags)
    ]


def _grouping_bit(dim: str, dims: Sequence[str]) -> int:
    return 2 ** (len(dims) - 1 - dims.index(dim))
