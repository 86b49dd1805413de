"""Test training data sampling for the model-based operators."""

import pytest
from pyspark.sql.functions import col, when, xxhash64

from smelthouse.llm.training import bounded_sample
from tests.support import assert_rows_equal, plan


@pytest.mark.parametrize(
    "row_count, limit", [(0, 5), (30, 50), (20_000, 1), (20_000, 300)]
)
def test_sample_selects_smallest_hashes_despite_key_skew(spark, row_count, limit):
    skewed_df = spark.range(row_count).select(
        when(col("id") % 3 > 0, col("id")).otherwise(0).alias("id")
    )
    assert_rows_equal(
        bounded_sample(skewed_df, limit, "id"),
        skewed_df.orderBy(xxhash64("id")).limit(limit),
    )


def test_rows_are_filtered_before_global_limit(spark):
    assert (
        "Filter"
        in plan(bounded_sample(spark.range(20_000), 10, "id")).partition("TakeOrdered")[
            2
        ]
    )
