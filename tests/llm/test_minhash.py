"""Test MinHash near-duplicate detection against brute-force comparison of full shingle sets."""

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from smelthouse.llm import jobs, linking
from smelthouse.llm.arrays import Lists, mix64
from smelthouse.llm.minhash import MinHash, drop_near_duplicates, find_near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    replace_random_words,
    similar_pairs,
    component_roots,
    run_named_query,
)
from tests.support import assert_rows_equal


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_clusters(texts):
    shingle_sets = [shingles(text) for text in texts]
    roots = component_roots(len(shingle_sets), similar_pairs(shingle_sets, 75))
    return [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in enumerate(roots)
    ]


def test_job_matches_reference_sql(spark, medium_dir):
    assert_rows_equal(
        jobs.near_duplicate_components(spark, medium_dir),
        run_named_query(medium_dir, "near_duplicate_components"),
    )


def test_handles_transitive_matches_threshold_boundary_and_edge_case_texts(spark, rng):
    chain = [prose(rng, 120)]
    long_text = prose(rng, 60_000)
    for _ in range(12):
        chain.append(replace_random_words(rng, chain[-1], 2))
    boundary_texts = ["a b c d e f g", "A B C\tD\nE  F G H", "a b c d e f x y"]
    texts = [
        *chain[::-1],
        *boundary_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two words",
        long_text,
        long_text[: len(long_text) * 2 // 3],
    ]
    expected = brute_force_clusters(texts)
    assert [row[2] for row in expected[:16]] == [0] * 13 + [13, 13, 15]
    assert_rows_equal(find_near_duplicates(make_documents(spark, texts)), expected)


def test_finds_all_matches_in_mostly_dissimilar_buckets(
    spark, rng, monkeypatch, as_if_large
):
    monkeypatch.setattr(linking, "_BLOCK_SIZE", 4)
    monkeypatch.setattr(linking, "_FIRST_REACH", 1)
    passage = prose(rng, 100)
    variants = [
        replace_random_words(rng, passage, rng.choice([2, 3, 3, 4])) for _ in range(150)
    ]
    texts = variants + [
        replace_random_words(rng, variant, 1) for variant in variants[100:]
    ]
    expected = brute_force_clusters(texts)
    assert 20 < sum(is_kept for *_, is_kept in expected) < 150
    assert_rows_equal(find_near_duplicates(make_documents(spark, texts)), expected)


@pytest.mark.parametrize("size", [8, 100, 5000])
def test_densified_signatures_estimate_jaccard_similarity(size):
    estimates = []
    for seed in range(20):
        items = mix64(np.arange(size * 5 // 4) + seed * 10**6)
        sets = Lists(
            np.concatenate([items[:size], items[-size:]]), np.array([0, size, 2 * size])
        ).distinct()
        left, right = MinHash().signatures(sets)
        assert np.isin(left, sets[0]).all()
        estimates.append((left == right).mean())
    assert np.mean(estimates) == pytest.approx(0.6, abs=0.04)


def test_shingles_do_not_cross_document_boundaries():
    single, batched = (
        MinHash().shingles(pa.array(texts))
        for texts in (["a b"], ["x", "a b", "c d e f"])
    )
    assert single[0].tolist() == batched[1].tolist()


def test_dedup_preserves_full_rows_with_edge_case_ids_and_column_name_collisions(spark):
    docs = make_documents(
        spark,
        ["same text", "same text", "Same Text", "same text", None, None],
        [4, 4, 9, None, 1, 2],
    )
    result = drop_near_duplicates(
        docs.withColumns({"kept": lit("mine"), "digest": lit(None).cast("int")})
    )
    expected = [
        (4, "same text"),
        (4, "same text"),
        (None, "same text"),
        (1, None),
        (2, None),
    ]
    assert_rows_equal(result, [(*row, "mine", None) for row in expected])


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_documents(spark, [])).isEmpty()
