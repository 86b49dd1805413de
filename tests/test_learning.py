"""Tests for the ML jobs: accuracy on held-out data and handling of inputs too small to train on."""

import math
import random
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from smelthouse.expected import load_expected_sql
from smelthouse.learning import jobs
from smelthouse.learning.forecast import forecast_demand
from smelthouse.learning.product_lines import predict_product_lines
from smelthouse.learning.recommendations import SMOOTHING, recommend_products
from smelthouse.learning.repeat_purchase import predict_repeat_purchases
from smelthouse.learning.segments import RFM_COLUMNS, with_segments
from smelthouse.learning.tastes import fit_preference_clusters
from smelthouse.plans.model import Model
from smelthouse.plans.silver import PRODUCT_LINES
from tests.support import assert_rows_equal, run_duckdb_query, to_tuples

PURCHASES_SQL = """
-- uses: order_lines
SELECT DISTINCT customer_id, product_number, order_date < DATE '2025-07-01' AS is_history
FROM order_lines WHERE customer_id IS NOT NULL AND product_number IS NOT NULL AND order_date IS NOT NULL
"""
REPEAT_BUYERS_SQL = """
-- uses: silver_sales
SELECT sls_cust_id, bool_or(sls_order_dt BETWEEN DATE '2025-07-01' AND DATE '2025-12-31') AS bought_again
FROM silver_sales WHERE sls_cust_id IS NOT NULL GROUP BY ALL HAVING min(sls_order_dt) < DATE '2025-07-01'
"""
MONTHLY_UNITS_SQL = """
-- uses: labelled_star
SELECT category, order_month, coalesce(sum(quantity), 0)::BIGINT FROM labelled_star
WHERE order_year BETWEEN 2021 AND 2025 GROUP BY ALL
"""


def split_purchases_at_cutoff(data_dir):
    """Return each customer's products before the cutoff, and the (customer, product) pairs on or after it."""
    history, holdout = {}, set()
    for customer, product, is_history in to_tuples(
        run_duckdb_query(data_dir, PURCHASES_SQL)
    ):
        if is_history:
            history.setdefault(customer, set()).add(product)
        else:
            holdout.add((customer, product))
    return history, holdout


def assert_ten_unpurchased_products_per_customer(recommendations, history):
    catalogue = set().union(*history.values())
    product_ranks = {customer: {} for customer in history}
    for customer, rank, product in recommendations:
        product_ranks[customer][product] = rank
    assert sum(map(len, product_ranks.values())) == len(recommendations)
    for customer, purchased in history.items():
        assert sorted(product_ranks[customer].values()) == list(
            range(1, min(10, len(catalogue) - len(purchased)) + 1)
        )
        assert product_ranks[customer].keys() <= catalogue and purchased.isdisjoint(
            product_ranks[customer]
        )


def test_segments_converge_with_low_within_cluster_variance(spark, medium_dir):
    result_df = jobs.customer_segments(spark, medium_dir)
    assert_rows_equal(
        result_df.drop("segment"),
        run_duckdb_query(medium_dir, load_expected_sql("customer_rfm")).select(
            range(4)
        ),
    )
    customers_pdf = result_df.toPandas()
    features = np.log1p(customers_pdf[list(RFM_COLUMNS)].clip(lower=0).to_numpy(float))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(customers_pdf.segment) == set(range(5))
    centroids = np.array(
        [
            features[customers_pdf.segment == segment].mean(axis=0)
            for segment in range(5)
        ]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == customers_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(features)), customers_pdf.segment].sum()
        <= 0.35 * (features**2).sum()
    )


@pytest.mark.parametrize("distinct_points", [1, 3, 5])
def test_few_distinct_points_get_separate_segments(spark, distinct_points):
    recency_expr = f"least(id, {distinct_points - 1}) AS recency_days"
    customers_df = spark.range(300).selectExpr(
        recency_expr, "1 AS frequency", "-id AS monetary"
    )
    pairs = set(
        to_tuples(with_segments(customers_df).select("recency_days", "segment"))
    )
    assert len(pairs) == len({segment for _, segment in pairs}) == distinct_points


def test_repeat_purchase_model_has_high_auc_and_is_calibrated(spark, medium_dir):
    result_df = jobs.repeat_purchase_model(spark, medium_dir)
    assert_rows_equal(
        result_df.drop("probability"), run_duckdb_query(medium_dir, REPEAT_BUYERS_SQL)
    )
    scored_pdf = result_df.toPandas()
    positives = scored_pdf.bought_again.sum()
    negatives = (~scored_pdf.bought_again).sum()
    u_statistic = (
        scored_pdf.probability.rank()[scored_pdf.bought_again].sum()
        - positives * (positives + 1) / 2
    )
    assert u_statistic / (positives * negatives) >= 0.8
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf.bought_again.mean(), abs=0.05
    )


def test_orders_on_or_after_cutoff_do_not_leak_into_models(spark, small_dir):
    lines_df = Model.of_extracts(spark, small_dir).lines
    input_dfs = lines_df, lines_df.where(col("order_date") < jobs.CUTOFF)
    full_data_scores, pre_cutoff_scores = (
        dict(to_tuples(predict_repeat_purchases(df, jobs.CUTOFF).drop("bought_again")))
        for df in input_dfs
    )
    assert full_data_scores == pytest.approx(pre_cutoff_scores, abs=1e-9)
    assert_rows_equal(*(recommend_products(df, jobs.CUTOFF) for df in input_dfs))


@pytest.mark.parametrize("size, allowed_error", [("sf0.01", 1.2), ("sf0.1", 0.6)])
def test_forecast_error_is_bounded_relative_to_mean_baseline(
    spark, data_root, size, allowed_error
):
    data_dir = str(data_root / size)
    units_sold = {
        (category, month): units
        for category, month, units in to_tuples(
            run_duckdb_query(data_dir, MONTHLY_UNITS_SQL)
        )
    }
    rows = to_tuples(jobs.demand_forecast(spark, data_dir))
    expected_keys = [
        (name, date(2025, n, 1))
        for name in {c for c, month in units_sold if month.year < 2025}
        for n in range(1, 13)
    ]
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, units_sold.get(key, 0)) for key in expected_keys
    )

    def predict_baseline(category):
        return (
            sum(
                units_sold.get((category, date(2024, month, 1)), 0)
                for month in range(1, 13)
            )
            / 12
        )

    baseline_error = sum(
        abs(actual - predict_baseline(category)) for category, _, actual, _ in rows
    )
    assert (
        sum(abs(actual - forecast) for *_, actual, forecast in rows)
        <= allowed_error * baseline_error
    )


def test_forecast_captures_seasonality_and_ignores_target_year_data(spark):
    history = [
        ("Tents", date(year, month, 9), 10 + month)
        for year in range(2021, 2025)
        for month in range(1, 13)
    ]
    lines = [
        *history,
        ("Tents", date(2025, 1, 5), 9999),
        ("New", date(2025, 1, 5), 7),
        (None, date(2021, 3, 1), -4),
    ]
    forecast_df = forecast_demand(
        spark.createDataFrame(lines, "category string, order_date date, quantity int"),
        2025,
    )
    expected_tents = [
        ("Tents", date(2025, month, 1), 9999 * (month == 1), 10.0 + month)
        for month in range(1, 13)
    ]
    assert_rows_equal(
        forecast_df,
        [
            *expected_tents,
            *(("n/a", date(2025, month, 1), 0, 0.0) for month in range(1, 13)),
        ],
    )


def test_forecast_keeps_seasonal_peak_and_ignores_single_outlier(spark):
    def get_units(category, month):
        return 500 if (category, month) == ("Sledges", 12) else 100

    lines = [
        (c, date(y, m, 9), get_units(c, m))
        for c in ("Sledges", "Socks")
        for y in range(2021, 2025)
        for m in range(1, 13)
    ]
    sales_df = spark.createDataFrame(
        [*lines, ("Socks", date(2024, 5, 1), 99_999)],
        "category string, order_date date, quantity int",
    )
    for category, month, _, forecast in to_tuples(forecast_demand(sales_df, 2025)):
        assert forecast == pytest.approx(get_units(category, month.month))


def test_product_line_model_handles_high_cardinality_categories(spark):
    labels = list(PRODUCT_LINES.values())
    products = [
        (key, "Part", f"C{key % 301}", labels[key % 301 % 4]) for key in range(1, 3011)
    ]
    schema = "product_key bigint, product_name string, category_id string, product_line string"
    predictions = to_tuples(
        predict_product_lines(spark.createDataFrame(products, schema))
    )
    assert len(predictions) == 602 and all(
        label == predicted for _, label, predicted in predictions
    )


def test_product_line_model_meets_holdout_accuracy_threshold(spark, medium_dir):
    result_df = jobs.product_line_imputation(spark, medium_dir)
    products = to_tuples(
        run_duckdb_query(medium_dir, load_expected_sql("dim_products")).select(
            ["product_key", "product_line"]
        )
    )
    assert_rows_equal(
        result_df.drop("predicted_line"),
        [(key, label) for key, label in products if label == "n/a" or key % 5 == 0],
    )
    assert (
        np.mean(
            [
                label == predicted
                for _, label, predicted in to_tuples(result_df)
                if label != "n/a"
            ]
        )
        >= 0.6
    )


def test_product_line_model_ignores_case_and_holdout_labels(spark):
    train_rows = [(key, f"Crag {key}", "A", "Mountain") for key in (1, 2, 3)]
    train_rows += [(key, f"Aero {key}", "A", "Road") for key in (6, 7, 8, 9)]
    holdout_rows = [(key, "CRAG", "A", "Touring") for key in range(10, 60, 5)]
    schema = "product_key bigint, product_name string, category_id string, product_line string"
    result_df = predict_product_lines(
        spark.createDataFrame(
            [*train_rows, *holdout_rows, (99, None, None, "n/a")], schema
        )
    )
    assert_rows_equal(
        result_df,
        [
            *((key, "Touring", "Mountain") for key, *_ in holdout_rows),
            (99, "n/a", "Road"),
        ],
    )


def test_recommendations_outperform_popularity_baseline(spark, medium_dir):
    history, holdout = split_purchases_at_cutoff(medium_dir)
    recommendations = to_tuples(jobs.product_recommendations(spark, medium_dir))
    assert_ten_unpurchased_products_per_customer(recommendations, history)

    products, buyer_counts = np.unique(
        [product for purchased in history.values() for product in purchased],
        return_counts=True,
    )
    best_sellers = products[np.argsort(-buyer_counts, kind="stable")].tolist()
    baseline = {
        (customer, product)
        for customer, purchased in history.items()
        for product in [
            candidate
            for candidate in best_sellers[: len(purchased) + 10]
            if candidate not in purchased
        ][:10]
    }
    assert len(
        {(customer, product) for customer, _, product in recommendations} & holdout
    ) > len(baseline & holdout)


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(7)
    catalogue = [f"P{i:02d}" for i in range(70)]
    weights = [1 / rank for rank in range(1, 71)]
    history = {
        customer: set(rng.choices(catalogue, weights, k=rng.choice([1, 5, 90])))
        for customer in range(97)
    }
    buyer_counts = Counter(
        product for purchased in history.values() for product in purchased
    )

    lines = [
        (customer, product, date(2024, 1, 1))
        for customer, purchased in history.items()
        for product in purchased
    ]
    lines_df = spark.createDataFrame(
        lines, "customer_id bigint, product_number string, order_date date"
    )
    cluster_ids = dict(
        to_tuples(fit_preference_clusters(lines_df.drop("order_date"), 4).drop("owned"))
    )

    def get_top_products(customer):
        groups = [
            list(history.values()),
            [
                purchased
                for other, purchased in history.items()
                if cluster_ids[other] == cluster_ids[customer]
            ],
        ]
        scores = {
            p: max(
                sum(p in purchased for purchased in g) / (len(g) + SMOOTHING)
                for g in groups
            )
            for p in buyer_counts
        }
        return sorted(
            buyer_counts.keys() - history[customer],
            key=lambda product: (-scores[product], product),
        )[:10]

    expected = [
        (customer, *ranked_product)
        for customer in history
        for ranked_product in enumerate(get_top_products(customer), 1)
    ]
    assert_rows_equal(
        recommend_products(lines_df, jobs.CUTOFF, taste_count=4), expected
    )


def test_one_differing_purchase_changes_recommendations(spark):
    rng = random.Random(1)
    common_products = ["bell", "lock", "pump"]
    history = {1: [*common_products, "road 0"], 2: [*common_products, "trail 0"]}
    for customer in range(10, 210):
        history[customer] = common_products + [
            f"{'road' if customer % 2 else 'trail'} {n}"
            for n in rng.sample(range(8), 4)
        ]
    lines = [
        (customer, product, date(2024, 1, 1))
        for customer, purchased in history.items()
        for product in purchased
    ]
    lines_df = spark.createDataFrame(
        lines, "customer_id bigint, product_number string, order_date date"
    )
    recommendations = to_tuples(
        recommend_products(lines_df, jobs.CUTOFF, picks=3, taste_count=4).where(
            "customer_id < 3"
        )
    )
    assert {
        (customer, product.split()[0]) for customer, _, product in recommendations
    } == {(1, "road"), (2, "trail")}


def test_recommends_remaining_products_when_few_are_unpurchased(spark):
    catalogue = {f"P{i:03d}" for i in range(300)}
    least_popular = set(sorted(catalogue)[-12:])
    history = {
        1: catalogue,
        2: catalogue - least_popular,
        3: catalogue - {"P150", "P299"},
        4: {"P007"},
    }
    lines = [
        (customer, product, date(2024, 1, 1))
        for customer, purchased in history.items()
        for product in purchased
    ]
    lines_df = spark.createDataFrame(
        lines, "customer_id bigint, product_number string, order_date date"
    )
    assert_ten_unpurchased_products_per_customer(
        to_tuples(recommend_products(lines_df, jobs.CUTOFF)), history
    )


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
def test_all_models_handle_edge_case_and_empty_tables(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert all(
        0 <= row[-1] < 5 for row in to_tuples(jobs.customer_segments(spark, data_dir))
    )
    assert all(
        0 <= row[1] <= 1
        for row in to_tuples(jobs.repeat_purchase_model(spark, data_dir))
    )
    assert all(
        0 <= row[-1] < math.inf
        for row in to_tuples(jobs.demand_forecast(spark, data_dir))
    )
    assert all(
        row[-1] in PRODUCT_LINES.values()
        for row in to_tuples(jobs.product_line_imputation(spark, data_dir))
    )
    assert_ten_unpurchased_products_per_customer(
        to_tuples(jobs.product_recommendations(spark, data_dir)),
        split_purchases_at_cutoff(data_dir)[0],
    )
