"""Test that sketch estimates match the exact results within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from smelthouse.sketches import jobs
from smelthouse.sketches.estimates import buyer_sketches, heavy_hitters
from tests.support import run_duckdb_query, to_tuples

BUYERS_SQL = """
-- uses: order_lines, dim_products
SELECT coalesce(category, 'n/a'), period, count(DISTINCT customer_id)
FROM (
    SELECT *, unnest([strftime(order_date, '%Y-%m'), strftime(order_date, '%Y'), 'all']) AS period
    FROM order_lines LEFT JOIN dim_products USING (product_number)
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
)
GROUP BY ALL
"""
ORDER_VALUES_SQL = """
-- uses: order_lines
SELECT order_year, list(amount ORDER BY amount)
FROM (
    SELECT year(min(order_date)) AS order_year, coalesce(sum(sales_amount), 0)::BIGINT AS amount
    FROM order_lines WHERE order_number IS NOT NULL GROUP BY order_number
)
WHERE order_year IS NOT NULL GROUP BY ALL
"""
KEY_COUNTS_SQL = """
SELECT 'sls_prd_key', sls_prd_key, count(*) FROM crm_sales_details GROUP BY ALL
UNION ALL SELECT 'sls_cust_id', sls_cust_id::VARCHAR, count(*) FROM crm_sales_details GROUP BY ALL
"""
LOOKUP_KEYS_SQL = """
-- uses: silver_customers, silver_erp_persons, silver_erp_locations, dim_products
VALUES
    ('person', (SELECT list(cst_key) FROM silver_customers), (SELECT list(cid) FROM silver_erp_persons)),
    ('location', (SELECT list(cst_key) FROM silver_customers), (SELECT list(cid) FROM silver_erp_locations)),
    ('category', (SELECT list(category_id) FROM dim_products), (SELECT list(id) FROM erp_px_cat_g1v2)),
    ('product', (SELECT list(sls_prd_key) FROM crm_sales_details), (SELECT list(product_number) FROM dim_products)),
    ('customer', (SELECT list(sls_cust_id::VARCHAR) FROM crm_sales_details),
     (SELECT list(cst_id::VARCHAR) FROM silver_customers))
"""


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_buyers_per_period(spark, data_dir):
    exact = {
        row[:2]: row[2] for row in to_tuples(run_duckdb_query(data_dir, BUYERS_SQL))
    }
    estimated = {
        row[:2]: row[2]
        for row in to_tuples(jobs.approx_active_customers(spark, data_dir))
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_buyer_sketch_size_does_not_grow_with_cardinality(spark):
    def get_sketch_size(num_buyers):
        star_df = spark.range(num_buyers).selectExpr(
            "id AS customer_id", "DATE '2024-03-09' AS order_date", "'A' AS category"
        )
        return len(buyer_sketches(star_df).first()["buyers"])

    assert get_sketch_size(50_000) == get_sketch_size(1_000_000) < 17_000


def test_order_value_percentiles(spark, data_dir):
    exact = dict(to_tuples(run_duckdb_query(data_dir, ORDER_VALUES_SQL)))
    rows = to_tuples(jobs.approx_order_value_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in rows) == [
        (year, pct) for year in sorted(exact) for pct in (25, 50, 75, 90, 99)
    ]
    for year, percentile, count, value in rows:
        min_rank = bisect_left(exact[year], value) + 1
        max_rank = bisect_right(exact[year], value)
        tolerance = count / 1000 + 1
        assert count == len(exact[year]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_hot_keys(spark, data_dir):
    exact = {
        row[:2]: row[2] for row in to_tuples(run_duckdb_query(data_dir, KEY_COUNTS_SQL))
    }
    line_count = sum(exact.values()) / 2
    estimated = {
        row[:2]: row[2] for row in to_tuples(jobs.approx_hot_keys(spark, data_dir))
    }

    def get_frequent_keys(min_share):
        return {
            key
            for key, count in exact.items()
            if key[1] is not None and count >= min_share * line_count
        }

    assert get_frequent_keys(0.005) <= estimated.keys() <= get_frequent_keys(0.004)
    assert estimated == pytest.approx(
        {key: exact[key] for key in estimated}, abs=line_count / 1000
    )


def test_heavy_hitters_finds_key_at_threshold_in_high_cardinality_data(spark):
    key_expr = "CASE WHEN id % 1000 < 5 THEN '' WHEN id % 10000 >= 9961 THEN 'too rare' ELSE string(id) END AS key"
    assert [
        row[0]
        for row in to_tuples(
            heavy_hitters(spark.range(1_000_000).selectExpr(key_expr), "key")
        )
    ] == [""]


def test_key_overlap(spark, data_dir):
    estimates = {
        name: counts
        for name, *counts in to_tuples(jobs.approx_key_overlap(spark, data_dir))
    }
    for name, *key_lists in to_tuples(run_duckdb_query(data_dir, LOOKUP_KEYS_SQL)):
        left, right = (set(keys or []) - {None} for keys in key_lists)
        *cardinalities, overlap = estimates.pop(name)
        assert cardinalities == pytest.approx([len(left), len(right)], rel=0.05, abs=2)
        assert overlap == pytest.approx(
            len(left & right), abs=max(2, 0.05 * len(left | right))
        )
        assert 0 <= overlap <= min(cardinalities)
    assert not estimates
