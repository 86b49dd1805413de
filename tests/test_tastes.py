"""Test that preference clustering matches a reference implementation and does not repeatedly shuffle purchases."""

import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import lit

from smelthouse.learning import recommendations
from smelthouse.learning.tastes import fit_preference_clusters
from tests.support import assert_rows_equal, get_shuffle_stats, to_tuples

CUSTOMERS, PRODUCTS, TASTES = 400, 30, 4


@pytest.fixture(scope="module")
def purchases(spark):
    rng = random.Random(3)
    rows = [
        (c, str(p))
        for c in range(CUSTOMERS)
        for p in rng.sample(range(PRODUCTS), rng.randint(1, 20))
    ]
    return spark.createDataFrame(
        rows, "customer_id bigint, product_number string"
    ).checkpoint()


@pytest.mark.parametrize("most_owned", [10, PRODUCTS])
def test_clusters_match_numpy_reference_regardless_of_blocking_threshold(
    spark, purchases, most_owned
):
    purchase_matrix = np.zeros((CUSTOMERS, PRODUCTS), np.int64)
    for customer, product in to_tuples(purchases):
        purchase_matrix[customer, int(product)] = 1
    initial_clusters = [
        cluster
        for (cluster,) in to_tuples(
            spark.range(CUSTOMERS).selectExpr(f"pmod(xxhash64(id), {TASTES})")
        )
    ]
    responsibilities = np.eye(TASTES, dtype=np.int64)[initial_clusters] * 10_000
    for _ in range(5):
        smoothed_counts = purchase_matrix.T @ responsibilities + 5000
        log_likelihoods = purchase_matrix @ (
            np.log(smoothed_counts / smoothed_counts.sum(0)) * 10_000
        ).astype(np.int64)
        weights = np.exp(
            (log_likelihoods - log_likelihoods.max(1, keepdims=True)) / 10_000
        )
        responsibilities = (weights / weights.sum(1, keepdims=True) * 10_000).astype(
            np.int64
        )
    expected = zip(
        range(CUSTOMERS),
        log_likelihoods.argmax(1).tolist(),
        purchase_matrix.sum(1).tolist(),
    )
    assert_rows_equal(fit_preference_clusters(purchases, TASTES, most_owned), expected)


def test_purchases_are_shuffled_at_most_once(purchases, as_if_large, monkeypatch):
    original_checkpoint = type(purchases).checkpoint
    checkpointed_dfs = []
    monkeypatch.setattr(
        type(purchases),
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )
    fit_preference_clusters(purchases, TASTES)
    shuffled_row_count = sum(
        count
        for df in checkpointed_dfs
        for columns, count in get_shuffle_stats(df)
        if set(purchases.columns) <= columns
    )
    assert checkpointed_dfs and shuffled_row_count <= purchases.count()


def test_shared_and_per_customer_candidates_yield_same_recommendations(
    purchases, monkeypatch
):
    lines_df = purchases.withColumn("order_date", lit(date(2024, 1, 1)))
    cutoff = date(2025, 1, 1)
    expected_df = recommendations.recommend_products(lines_df, cutoff, 12, TASTES)
    monkeypatch.setattr(recommendations, "_FEW_PRODUCTS", 5)
    assert_rows_equal(
        recommendations.recommend_products(lines_df, cutoff, 12, TASTES), expected_df
    )
