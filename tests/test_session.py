"""Tests for concurrent job submission."""

from threading import Barrier

import pytest

from smelthouse.session import run_concurrently


def test_jobs_run_concurrently_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=60)

    def get_team_property():
        barrier.wait()
        return sc.getLocalProperty("team")

    sc.setLocalProperty("team", "sales")
    assert run_concurrently(spark, get_team_property, get_team_property) == [
        "sales",
        "sales",
    ]


def test_error_is_raised_only_after_other_jobs_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
