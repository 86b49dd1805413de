"""Tests for fact table key lookups and denormalization when dimensions are too large to broadcast."""

import pyarrow.parquet as pq
import pytest

from smelthouse.merges.sales import ORDER_KEY, OrderLines
from smelthouse.merges.star import SalesFact
from smelthouse.plans.gold import denormalize_fact
from smelthouse.plans.silver import CURRENT_RULES, sales_columns
from smelthouse.session import settings
from smelthouse.sources.schemas import SALES
from tests.support import assert_rows_equal, create_extract_df, plan, get_shuffle_stats

NUM_ORDER_LINES = 20_000


@pytest.fixture
def fact(spark):
    """Return a fact table where 80% of rows use a few hot keys. The rest span all keys, including unmatched and null."""
    key_exprs = (
        "nullif(if(id % 5 > 0, id % 23, id % 1103), 7)",
        "nullif(if(id % 5 > 0, id % 29, id % 1109), 9)",
    )
    return (
        spark.range(NUM_ORDER_LINES)
        .selectExpr("id", *key_exprs)
        .toDF("line", "product_key", "customer_key")
    )


@pytest.fixture
def customers(spark):
    return spark.range(1000).selectExpr(
        "id AS customer_key", "nullif(id % 4, 0) AS country"
    )


@pytest.mark.parametrize(
    "threshold, most_moved", [("1k", NUM_ORDER_LINES / 2), ("-1", 2 * NUM_ORDER_LINES)]
)
def test_denormalize_shuffles_only_infrequent_keys_and_avoids_sort_merge_join(
    spark, fact, customers, threshold, most_moved
):
    products_df = spark.range(1100).selectExpr(
        "nullif(id % 1000, 3) AS product_key", "nullif(id % 3, 0) AS category"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        result_df = denormalize_fact(fact, products_df, customers)
        result_df.collect()
        assert (
            sum(
                count
                for columns, count in get_shuffle_stats(result_df)
                if "line" in columns
            )
            <= most_moved
        )
        assert "SortMergeJoin" not in plan(result_df)
    assert result_df.columns == [*fact.columns, "category", "country"]
    assert_rows_equal(
        result_df,
        fact.join(products_df, "product_key", "left").join(
            customers, "customer_key", "left"
        )[result_df.columns],
    )


def test_skewed_dimension_uses_sort_merge_join_to_allow_spilling(
    spark, fact, customers
):
    products_df = spark.range(1500).selectExpr("1100L AS product_key", "id AS category")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert (
            plan(denormalize_fact(fact, products_df, customers.limit(5))).count(
                "SortMergeJoin"
            )
            == 1
        )


def test_order_index_has_no_duplicates_and_excludes_matched_customers(spark, warehouse):
    sales_rows = [("A", "P", 1), ("B", "Q", 2), ("C", None, None)]
    records = (
        dict(zip(("sls_ord_num", "sls_prd_key", "sls_cust_id"), row))
        for row in sales_rows
    )
    order_lines = OrderLines(warehouse)
    order_lines.load(create_extract_df(spark, SALES, *records).select(*sales_columns()))
    products_df = spark.range(3).selectExpr(
        "id AS product_key", "'P' AS product_number", "'' AS history"
    )
    customers_df = spark.range(2).selectExpr("id AS customer_id", "id AS customer_key")
    SalesFact(warehouse, CURRENT_RULES).load(
        order_lines.rows.read(), products_df, customers_df
    )
    index_df = (
        warehouse.table("merged", "order_mentions").read().select("name", ORDER_KEY)
    )
    assert_rows_equal(
        index_df, [("product P", "=A"), ("product Q", "=B"), ("customer 2", "=B")]
    )


def test_fact_table_is_written_with_zstd_compression(warehouse, fact):
    files = warehouse.table("gold", "lines").replace(fact).read().inputFiles()
    codecs = {
        pq.read_metadata(path.removeprefix("file://"))
        .row_group(0)
        .column(0)
        .compression
        for path in files
    }
    assert codecs == {"ZSTD"}
