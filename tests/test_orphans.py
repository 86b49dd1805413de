"""Tests for detecting orphan keys that have no match in a dimension."""

from datetime import date

from smelthouse.quality.keys import find_orphan_keys
from tests.support import assert_rows_equal, plan


def test_finds_orphan_keys_without_broadcasting_dimension(spark):
    first_date = date(2024, 1, 1)
    last_date = date(2024, 2, 1)
    sales_rows = [
        (1, 5, first_date),
        (7, 2, last_date),
        (7, None, first_date),
        (7, 2, last_date),
        (None, None, None),
    ]
    lines_df = spark.createDataFrame(
        sales_rows, "customer_id bigint, sales_amount bigint, order_date date"
    )
    orphans_df = find_orphan_keys(
        lines_df,
        spark.range(8).selectExpr("nullif(id % 4, 0) AS customer_id"),
        "customer_id",
    )
    assert_rows_equal(
        orphans_df, [("7", 3, 4, first_date, last_date), (None, 1, 0, None, None)]
    )
    assert "Broadcast" not in plan(orphans_df)
