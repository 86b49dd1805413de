"""Test the pairwise quality ranker and its quantile filter using held-out accuracy."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from smelthouse.llm import jobs
from smelthouse.llm.quality import PASS_SCORE, fit_quantile_filter, fit_ranker
from smelthouse.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
from smelthouse.llm.training import fold
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, make_documents, prose
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def corpus(spark, medium_dir):
    return [
        jobs.read_table(spark, medium_dir, name) for name in ("documents", "labels")
    ]


@pytest.fixture(scope="module")
def learned(corpus):
    return jobs.fit_quality_filter(*corpus)


def test_text_statistics_match_hand_computed_values():
    actual = dict(
        zip(
            STATISTIC_NAMES,
            compute_text_statistics(pa.array(["x", "The cat cat!! | 42", "42"]))[1],
        )
    )
    expected = {
        "capitals": 1 / 19,
        "exclamations": 2 / 19,
        "symbols": 1 / 19,
        "digits": 2 / 19,
        "common_words": 1 / 4,
    }
    assert actual == actual | expected | {
        "stuttered_words": 1 / 4,
        "repeated_words": 1 / 4,
        "repeated_pairs": 0,
    }


def test_predicts_held_out_labels(spark, large_dir):
    scores = jobs.quality_scores(spark, large_dir)
    rows = scores.join(
        jobs.read_table(spark, large_dir, "labels"), "doc_id", "left"
    ).collect()
    assert len(rows) == jobs.read_table(spark, large_dir, "documents").count()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    for label in (0, 1):
        predictions = [
            row.predicted for row in rows if row.held_out and row.quality == label
        ]
        assert predictions.count(label) >= 0.98 * len(predictions) > 0


def test_held_out_labels_do_not_affect_scores(corpus, learned):
    docs, labels = corpus
    flipped_quality = when(
        fold("doc_id") == jobs.HELD_OUT_FOLD, 1 - col("quality")
    ).otherwise(col("quality"))
    retrained_filter = jobs.fit_quality_filter(
        docs.repartition(5), labels.withColumn("quality", flipped_quality)
    )
    assert_rows_equal(retrained_filter.score(docs), learned.score(docs))


def test_learns_ranking_from_pairwise_comparisons(spark, rng):
    uppercase_rates = [rng.random() for _ in range(240)]
    texts = [
        " ".join(
            word.upper() if rng.random() < rate else word
            for word in prose(rng, 300).split()
        )
        for rate in uppercase_rates
    ]
    train_pairs = [
        sorted(rng.sample(range(160), 2), key=uppercase_rates.__getitem__)
        for _ in range(1000)
    ] + [(None, 1), (1, 999)]
    docs = make_documents(spark, texts)
    strengths = collect_by_id(
        fit_ranker(
            docs, spark.createDataFrame(train_pairs, "winner long, loser long")
        ).rank(docs),
        "strength",
    )
    held_out_pairs = [
        (a, b)
        for a in range(160, 240)
        for b in range(160, 240)
        if uppercase_rates[a] < uppercase_rates[b]
    ]
    assert sum(strengths[a] > strengths[b] for a, b in held_out_pairs) > 0.93 * len(
        held_out_pairs
    )


@pytest.mark.parametrize("share", [0, 0.25, 1])
def test_filter_threshold_matches_corpus_quantile(corpus, learned, share):
    docs = corpus[0]
    quantile_filter = fit_quantile_filter(docs, learned.ranker, share)
    rows = sorted(quantile_filter.score(docs).select("strength", "predicted").collect())
    threshold = rows[int(share * len(rows))].strength if share < 1 else float("inf")
    assert [row.predicted for row in rows] == [
        row.strength >= threshold for row in rows
    ]
    assert quantile_filter.rejected_share == sum(
        not row.predicted for row in rows
    ) / len(rows)


def test_scores_full_text_and_handles_edge_case_texts(spark, rng, learned):
    clean_text = prose(rng, 2000)
    docs = make_documents(
        spark, [clean_text, clean_text + " SPAM!!" * 100_000, *EDGE_CASE_TEXTS]
    ).withColumn("score", lit("replaced"))
    scores = collect_by_id(learned.score(docs.union(docs)), "score")
    assert (
        scores[0]
        >= PASS_SCORE
        > scores[1]
        > scores[2]
        == scores[3]
        == min(scores.values())
        >= 0
    )


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1), (1, 1), (3, None), (None, 0)]])
def test_all_documents_pass_with_fewer_than_two_label_classes(spark, labels):
    docs = make_documents(spark, ["a", "b", "b", None], [0, 1, 1, None])
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    assert (
        jobs.fit_quality_filter(docs, labels).score(docs).where("predicted = 1").count()
        == 4
    )
    assert jobs.fit_quality_filter(docs.limit(0), labels).score(docs.limit(0)).isEmpty()
