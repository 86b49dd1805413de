"""Test SpotSigs against a naive reference implementation and all-pairs Jaccard similarity."""

import re

import pytest
from pyspark.sql.functions import lit

from smelthouse.llm.__main__ import main
from smelthouse.llm.spotsigs import (
    SpotSigs,
    fingerprint_similarity,
    cluster_similar_documents,
    with_fingerprints,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    prose,
    replace_random_words,
    similar_pairs,
    component_roots,
)
from tests.support import assert_rows_equal


def signatures(text, config=SpotSigs()):
    words = [
        word.decode()
        for word in re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())
    ]
    signature_set, last_anchor = set(), None
    for index, word in enumerate(words):
        last_anchor = index if word in config.anchors else last_anchor
        if last_anchor in (None, index) or index - last_anchor > config.longest_gap:
            chain, position = [word], index
            for _ in range(config.chain_length):
                position += config.spot_distance
                while (
                    position < len(words)
                    and words[position] in config.stop_words + config.anchors
                ):
                    position += 1
                chain += words[position : position + 1]
            signature_set.add(tuple(chain))
    return signature_set


def test_fingerprint_similarity_equals_jaccard_similarity_of_signatures(spark, rng):
    texts = [prose(rng, num_words) for num_words in (10, 80, 400, 30_000)] + [
        "the " + " | ".join(map(str, range(99)))
    ]
    pairs = [(text, replace_random_words(rng, text, 5)) for text in texts] + [
        (left, right) for left in EDGE_CASE_TEXTS for right in EDGE_CASE_TEXTS
    ]
    pairs_df = spark.createDataFrame(pairs, "text string, other string").withColumn(
        "near", lit("replaced")
    )
    rows = with_fingerprints(
        pairs_df, {"first": "text", "second": "other"}, {"near": ("text", "other")}
    ).collect()
    for row in rows:
        left, right = signatures(row.text), signatures(row.other)
        assert (
            row.near
            == fingerprint_similarity(row.first, row.second)
            == (len(left & right) / len(left | right) if left | right else 1)
        )
        assert (row.first == row.second) == (left == right)


def test_similarity_is_robust_to_navigation_boilerplate(spark, rng):
    prefix, suffix = prose(rng, 300), prose(rng, 300)
    menu = " Home | News | Sport | Weather | Shop | Imprint | Privacy | Jobs "
    fingerprints = collect_by_id(
        with_fingerprints(
            make_documents(spark, [f"{prefix} {suffix}", prefix + menu + suffix])
        ),
        "fingerprint",
    )
    assert fingerprint_similarity(fingerprints[0], fingerprints[1]) > 0.9


@pytest.mark.parametrize("percent", [40, 75])
def test_clustering_with_pruning_matches_brute_force(spark, rng, percent):
    passage, texts = prose(rng, 60), list(EDGE_CASE_TEXTS)
    for _ in range(30):
        text = f"{prose(rng, rng.choice([20, 100, 300]))} {passage}"
        texts += [
            replace_random_words(rng, text, rng.randrange(12))[
                : rng.randint(len(text) // 3, len(text) * 2)
            ]
            for _ in range(5)
        ]
    signature_sets = [signatures(text) for text in texts]
    roots = component_roots(len(signature_sets), similar_pairs(signature_sets, percent))
    assert 15 < len(set(roots)) < 140
    result = cluster_similar_documents(
        make_documents(spark, texts), percent, ranked_signatures=50
    )
    assert_rows_equal(
        result,
        [
            (doc_id, len(signature_sets[doc_id]), root)
            for doc_id, root in enumerate(roots)
        ],
    )


def test_handles_duplicate_rows_and_null_ids(spark):
    result = cluster_similar_documents(
        make_documents(spark, ["the cat"] * 4, [5, 5, 3, None]).withColumn(
            "set", lit(1)
        )
    )
    assert_rows_equal(result, [(5, 1, 3), (5, 1, 3), (3, 1, 3), (None, 1, None)])


def test_cli_writes_document_fingerprints(spark, tmp_path):
    docs = make_documents(spark, EDGE_CASE_TEXTS)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    main(["document_fingerprints", str(tmp_path), f"{tmp_path}/out"])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out"), with_fingerprints(docs).drop("text")
    )


def test_handles_empty_input(spark):
    assert with_fingerprints(make_documents(spark, [])).isEmpty()
    assert cluster_similar_documents(make_documents(spark, [])).isEmpty()
