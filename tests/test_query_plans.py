"""Tests for query plans over the order lines, which are by far the largest table."""

import re
from datetime import date

import pytest

from smelthouse.plans.jobs import fact_sales_ignore_case
from smelthouse.plans.model import Model
from smelthouse.session import settings
from smelthouse.sources.schemas import SALES
from tests.support import assert_matches_named_query, plan, get_shuffle_stats


@pytest.fixture
def model(spark, small_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield Model.of_extracts(spark, small_dir)


def test_cleaning_order_lines_avoids_shuffles_and_python_udfs(model):
    assert not re.search("Exchange|Python", plan(model.silver(SALES)))


def test_fact_sales_broadcasts_small_dimensions_without_shuffle(model):
    query_plan = plan(model.fact_sales)
    assert query_plan.count("BroadcastHashJoin") == 2 and not re.search(
        r"\bExchange", query_plan
    )


def test_large_dimension_join_filters_rows_and_prunes_columns_before_shuffle(
    model, as_if_large
):
    star_df = model.star(["category"], period=(date(2024, 1, 1), date(2024, 12, 31)))
    query_plan = plan(star_df.select("category", "quantity"))
    pre_shuffle_plan = query_plan.partition("Exchange")[2].partition("FileScan")[0]
    assert "Broadcast" not in query_plan and "2024-12-31" in pre_shuffle_plan
    assert re.findall("ReadSchema: (.*)", query_plan) == [
        "struct<sls_prd_key:string,sls_order_dt:int,sls_quantity:int>"
    ]


def test_case_insensitive_fact_limits_shuffle_when_dimensions_exceed_broadcast_threshold(
    spark, medium_dir
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        fact_df = fact_sales_ignore_case(spark, medium_dir)
        row_count = len(fact_df.collect())
        assert (
            0
            < sum(
                count
                for columns, count in get_shuffle_stats(fact_df)
                if "order_number" in columns
            )
            < row_count / 2
        )
        assert_matches_named_query(fact_df, medium_dir, "fact_sales_ignore_case")
