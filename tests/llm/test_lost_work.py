"""Test that operators return the same rows when shuffle output is lost and recomputed."""

import pytest

import corpus_pipeline
from smelthouse.llm import jobs
from tests.support import assert_rows_equal, losing_shuffles, to_tuples


@pytest.mark.parametrize(
    "job",
    [
        jobs.archived_pages,
        jobs.packed_sequences,
        pytest.param(jobs.embedding_neighbours, marks=pytest.mark.exhaustive),
        pytest.param(corpus_pipeline.run, marks=pytest.mark.exhaustive),
    ],
)
def test_output_is_unchanged_after_shuffle_loss(spark, small_dir, job):
    expected = to_tuples(job(spark, small_dir).drop("ids"))
    with losing_shuffles(spark):
        assert_rows_equal(job(spark, small_dir).drop("ids"), expected)
