"""Test the ordinal toxicity severity model using held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from smelthouse.llm import jobs
from smelthouse.llm.toxicity import fit_severity
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, make_documents, prose

# Synthetic toxic words, indexed by severity grade.
TOXIC_WORDS = ["", "zwibble", "quorxat", "vyxnurg"]


def test_predicts_held_out_flags(spark, large_dir):
    scores = jobs.toxicity_severities(spark, large_dir)
    rows = scores.join(
        jobs.read_table(spark, large_dir, "labels").toDF("doc_id", "quality", "flag"),
        "doc_id",
    ).collect()
    assert {row.grade for row in rows} == {0, 1, 2, 3}
    assert all(
        0 <= row.score <= row.severity <= 3 and row.toxic == (row.score >= 0.5)
        for row in rows
    )
    # 5% of flagged texts contain no distinguishing word, so a word-based model cannot reach perfect recall.
    for flag, min_recall in ((0, 0.995), (1, 0.92)):
        predictions = [row.toxic for row in rows if row.held_out and row.flag == flag]
        assert predictions.count(flag) >= min_recall * len(predictions) > 0


def test_learns_grades_with_shared_weights_and_ordered_thresholds(spark, rng):
    grades = [rng.choice([0, 0, 1, 2, 3]) for _ in range(600)]
    texts = [
        f"{prose(rng, 40)} {TOXIC_WORDS[grade]} {prose(rng, 40)}" for grade in grades
    ]
    train_labels = [
        *enumerate(grades[:400]),
        (0, grades[0]),
        (None, 3),
        (401, None),
        (402, -1),
        (9999, 2),
    ]
    docs = make_documents(spark, [*texts, *EDGE_CASE_TEXTS]).withColumns(
        {"grade": lit("replaced"), "terms": lit("mine")}
    )
    model = fit_severity(
        docs.union(docs), spark.createDataFrame(train_labels, "doc_id long, grade int")
    )
    assert len(model.thresholds) == 3 and (np.diff(model.thresholds) > 0).all()

    predictions = collect_by_id(model.score(docs), "grade", "severity", "terms")
    expected = grades + [0] * len(EDGE_CASE_TEXTS)
    for doc_id in range(400, len(expected)):
        assert predictions[doc_id] == (
            expected[doc_id],
            pytest.approx(expected[doc_id], abs=0.35),
            "mine",
        )

    clean_text = prose(rng, 50_000)
    probabilities = model.exceedance(
        pa.array([clean_text, clean_text + f" {TOXIC_WORDS[3]}" * 600])
    )
    assert (
        probabilities[0, 0]
        < 0.5
        < probabilities[1, 2]
        <= probabilities[1, 1]
        <= probabilities[1, 0]
    )


@pytest.mark.parametrize("grades", [[], [(0, 0), (1, 0)], [(0, 0), (1, 0), (2, 1)]])
def test_predicts_non_toxic_with_insufficient_training_data(spark, grades):
    docs = make_documents(spark, ["a b", None, "c"])
    grades = spark.createDataFrame(grades, "doc_id long, grade int")
    assert collect_by_id(
        fit_severity(docs, grades, split_flags_into=3).score(docs), "toxic"
    ) == {0: False, 1: False, 2: False}


def test_handles_empty_input(spark):
    docs = make_documents(spark, [])
    assert (
        fit_severity(docs, spark.createDataFrame([(1, 1)], "doc_id long, grade int"))
        .score(docs)
        .isEmpty()
    )
