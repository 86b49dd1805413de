"""Tests for surrogate key lookups using the packed key mapping."""

import pytest

from smelthouse.operators.joins import Dimension, lookup_with_hot_key_broadcast
from smelthouse.operators.numbering import Numbering
from smelthouse.plans.gold import with_customer_key
from smelthouse.session import settings
from tests.support import assert_rows_equal, get_shuffle_stats

SCHEMA = "customer_id bigint, customer_key bigint"
SMALLEST, LARGEST = -(2**63), 2**63 - 1


@pytest.mark.parametrize(
    "spread", ["id - 500", "id * 1001", "id + (id % 7) * 1000000000000", "xxhash64(id)"]
)
def test_key_lookup_avoids_shuffle_when_dimension_exceeds_broadcast_threshold(
    spark, spread
):
    id_expr = f"if(id = 11, NULL, {spread}) AS customer_id"
    customer_dim = Dimension.of(
        with_customer_key(spark.range(3000).where("id % 9 > 0").selectExpr(id_expr))
    )
    lines_df = (
        spark.range(10_000)
        .selectExpr("id AS line", "id % 3300 AS id")
        .selectExpr("line", id_expr)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        assert not customer_dim.fits_broadcast
        result_df = lookup_with_hot_key_broadcast(
            lines_df, {"customer_id": customer_dim}
        )
        result_df.collect()
        assert get_shuffle_stats(result_df) == []
    assert_rows_equal(
        result_df,
        lines_df.join(customer_dim.rows, "customer_id", "left")[
            "line", "customer_id", "customer_key"
        ],
    )


def test_pack_preserves_surrogate_keys_for_boundary_ids(spark):
    matched_rows = [
        (SMALLEST, 1),
        (-1, 2),
        (0, 3),
        (127, 4),
        (128, 5),
        (LARGEST, LARGEST),
    ]
    unmatched_rows = [
        (SMALLEST + 1, None),
        (1, None),
        (LARGEST - 1, None),
        (None, None),
    ]
    packed = Numbering.pack(
        spark.createDataFrame(matched_rows, SCHEMA), "customer_id", room=1000
    )
    ids_df = spark.createDataFrame(matched_rows + unmatched_rows, SCHEMA).select(
        "customer_id"
    )
    assert_rows_equal(packed.add_to(ids_df), matched_rows + unmatched_rows)


@pytest.mark.parametrize(
    "ids, numbers",
    [
        ("least(id, 8)", "least(id, 8)"),
        ("id", "10 - id"),
        ("id", "2 * id"),
        ("id", "nullif(id, 9)"),
    ],
    ids=["repeated row", "another order", "gaps", "null number"],
)
def test_pack_returns_none_when_encoding_would_be_lossy(spark, ids, numbers):
    keys_df = (
        spark.range(10).selectExpr(ids, numbers).toDF("customer_id", "customer_key")
    )
    assert Numbering.pack(keys_df, "customer_id", room=1000) is None


@pytest.mark.parametrize(
    "ids, room", [("id", 5000), ("if(id < 3000, id, id * 1000000000)", 100_000)]
)
def test_pack_returns_none_when_broadcast_or_block_exceeds_size_limit(spark, ids, room):
    keys_df = (
        spark.range(6000).selectExpr(ids, "id").toDF("customer_id", "customer_key")
    )
    assert Numbering.pack(keys_df, "customer_id", room) is None
