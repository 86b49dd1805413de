"""Test k-means tree nearest-neighbour search against brute-force search."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from smelthouse.llm import jobs
from smelthouse.llm.kmeans_tree import KMeansTree
from smelthouse.llm.neighbours import (
    NEIGHBOUR_COLUMNS,
    build_index,
    find_nearest_neighbours,
)
from tests.support import assert_rows_equal


def create_vectors_df(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id long, embedding array<double>"
    ).repartition(3)


def validate_and_compute_recall(result, matrix, query_ids):
    """Validate the scores and ordering of the returned neighbours, then return recall@5."""
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    rows = result.orderBy("query_id", "rank").collect()
    hits = 0
    assert [(row.query_id, row.rank) for row in rows] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 6)
    ]
    for start, query_id in zip(range(0, len(rows), 5), query_ids):
        neighbours, similarities = (
            rows[start : start + 5],
            unit_vectors @ unit_vectors[query_id],
        )
        similarities[query_id] = -np.inf
        assert [row.score for row in neighbours] == pytest.approx(
            similarities[[row.vec_id for row in neighbours]], abs=1e-13
        )
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        hits += sum(
            row.score >= np.sort(similarities)[-5] - 1e-13 for row in neighbours
        )
    return hits / len(rows)


def test_best_bins_visits_each_leaf_once_starting_with_assigned_leaf():
    points = np.random.default_rng(1).normal(size=(900, 6))
    tree = KMeansTree.fit(
        points / np.linalg.norm(points, axis=1, keepdims=True),
        leaf_size=10,
        branching=4,
    )
    assert len(tree.centres) > 5
    for point, leaf in zip(points[:20], tree.leaves_of(points)):
        visit_order = list(tree.best_bins(point))
        assert visit_order[0] == leaf and sorted(visit_order) == list(
            range(tree.leaf_count)
        )


def test_job_meets_recall_target(spark, large_dir):
    rows = jobs.read_table(spark, large_dir, "embeddings").orderBy("vec_id").collect()
    result = jobs.embedding_neighbours(spark, large_dir)
    assert dict(result.dtypes) == NEIGHBOUR_COLUMNS
    assert (
        validate_and_compute_recall(
            result, np.array([row.embedding for row in rows]), range(0, len(rows), 50)
        )
        >= 0.95
    )


def test_calibration_generalises_to_other_queries_with_few_leaf_visits(
    spark, as_if_large
):
    np_rng = np.random.default_rng(2)
    matrix = np.repeat(np_rng.normal(size=(40, 16)), 100, axis=0) + np_rng.normal(
        0, 0.4, (4000, 16)
    )
    vectors_df = create_vectors_df(spark, enumerate(matrix.tolist()))
    index = build_index(vectors_df, leaf_rows=25, sample_values=16 * 1500)
    assert index.leaf_sizes.sum() == index.rows.count() == len(matrix)
    result = find_nearest_neighbours(
        index,
        vectors_df.where("vec_id % 4 = 0"),
        calibration_queries=150,
        shard_rows=100,
    )
    assert validate_and_compute_recall(result, matrix, range(0, 4000, 4)) >= 0.9
    assert result.first().leaf_visits < len(index.leaf_sizes) / 10


def test_ties_among_many_duplicate_vectors_are_broken_by_smallest_id(spark):
    matrix = np.random.default_rng(3).normal(size=(900, 8))
    matrix[::3] = matrix[0]
    vectors_df = create_vectors_df(spark, enumerate(matrix.tolist()))
    result = find_nearest_neighbours(
        build_index(vectors_df, leaf_rows=16),
        vectors_df.where("vec_id IN (3, 600)"),
        shard_rows=32,
    )
    expected = {3: [0, 6, 9, 12, 15], 600: [0, 3, 6, 9, 12]}
    expected_rows = [
        (query_id, rank, vec_id)
        for query_id, vec_ids in expected.items()
        for rank, vec_id in enumerate(vec_ids, 1)
    ]
    assert_rows_equal(result.select("query_id", "rank", "vec_id"), expected_rows)


@pytest.mark.parametrize("shard_rows", [8, 4096])
def test_neighbours_are_deduplicated_by_id(spark, shard_rows):
    variants = [(1, [1.0, i / 100]) for i in range(8)]
    duplicates = [(2, [1.0, 0.2])] * 4 + [(3, [1.0, 0.3])] * 40
    vectors_df = create_vectors_df(
        spark,
        [
            *variants,
            *duplicates,
            *((vec_id, [1.0, vec_id / 10]) for vec_id in range(4, 20)),
        ],
    )
    result = find_nearest_neighbours(
        build_index(vectors_df),
        create_vectors_df(spark, [(0, [1.0, 0.0])]),
        shard_rows=shard_rows,
    )
    assert_rows_equal(
        result.select("rank", "vec_id"), [(rank, rank) for rank in range(1, 6)]
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1e200, 0.0]),
        (2, [0.0, 1e-200]),
        (3, [-3.0, 4.0]),
        (3, [-3.0, 4.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
        [1.0, 2.0, 3.0],
    ]
    vectors_df = create_vectors_df(
        spark, [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)]
    ).withColumn("leaf", lit("mine"))
    result = find_nearest_neighbours(
        build_index(vectors_df, leaf_rows=1), vectors_df
    ).select("query_id", "rank", "vec_id", "score")
    assert_rows_equal(
        result,
        [
            (1, 1, 2, 0.0),
            (1, 2, 3, -0.6),
            (2, 1, 3, 0.8),
            (2, 2, 1, 0.0),
            (3, 1, 2, 0.8),
            (3, 2, 1, -0.6),
        ],
    )


@pytest.mark.parametrize("table", [[], [(0, [1.0, 2.0])]])
def test_returns_empty_result_without_candidates(spark, table):
    result = find_nearest_neighbours(
        build_index(create_vectors_df(spark, table)), create_vectors_df(spark, table)
    )
    assert dict(result.dtypes) == NEIGHBOUR_COLUMNS and result.isEmpty()
