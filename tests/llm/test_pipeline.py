"""Test the five-stage pipeline end to end on a corpus with injected test documents."""

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from smelthouse.llm.jobs import read_table
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, make_documents, prose

INJECTED_ID_OFFSET = 10**6


def add_corpus_columns(docs):
    null_string = lit(None).cast("string")
    return docs.withColumns(
        {
            "lang": null_string,
            "source": null_string,
            "n_chars": length("text").cast("long"),
        }
    )


def test_pipeline_applies_each_stage_and_retains_clean_documents(
    spark, rng, medium_dir, tmp_path
):
    first, second, third, banner = (
        prose(rng, num_words) for num_words in (300, 300, 300, 12)
    )
    # The email address is synthetic.
    texts = [
        f"{banner}\n{first}",
        " ".join(f"{word.upper()}!!" for word in third.split()[:30] * 10),
        f"{banner}\n{first}",
        f"{second}\n{banner[:-1]}?!",
        second.replace(" ", "\n", 1).replace(". ", ".\n", 3),
        f"{third} jo@mail.example",
        None,
    ]
    injected_docs = add_corpus_columns(
        make_documents(
            spark, texts, range(INJECTED_ID_OFFSET, INJECTED_ID_OFFSET + len(texts))
        )
    )
    read_table(spark, medium_dir, "documents").union(injected_docs).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    read_table(spark, medium_dir, "labels").write.parquet(f"{tmp_path}/labels.parquet")

    chunks = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    stage_outputs = {}
    for name, _ in corpus_pipeline.STAGES[:-1]:
        result = spark.read.parquet(f"{tmp_path}/out/{name}")
        assert (
            result.dtypes == injected_docs.dtypes
            and result.where("n_chars != length(text)").isEmpty()
        )
        stage_outputs[name] = {
            doc_id - INJECTED_ID_OFFSET: text
            for doc_id, text in collect_by_id(result, "text").items()
            if doc_id >= INJECTED_ID_OFFSET
        }
    assert stage_outputs["quality"] == {i: texts[i] for i in (0, 2, 3, 4, 5)}
    assert stage_outputs["line_dedup"] == {
        0: texts[0],
        3: second,
        4: texts[4],
        5: texts[5],
    }
    assert stage_outputs["near_dedup"] == {0: texts[0], 3: second, 5: texts[5]}
    assert stage_outputs["pii"] == {0: texts[0], 3: second, 5: f"{third} <EMAIL>"}
    assert (
        collect_by_id(chunks, "doc_tokens").keys()
        == collect_by_id(result, "text").keys()
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_edge_case_rows_column_name_collisions_and_empty_input(
    spark, small_dir, stage
):
    edge_case_docs = add_corpus_columns(
        make_documents(
            spark,
            EDGE_CASE_TEXTS * 3,
            [*range(len(EDGE_CASE_TEXTS))] * 2 + [None] * len(EDGE_CASE_TEXTS),
        )
    )
    extra_columns = {
        name: lit("mine")
        for name in ("predicted", "n_removed", "kept", "spans", "length", "key")
    }
    result, empty_result = (
        stage(spark, docs.withColumns(extra_columns), small_dir)
        for docs in (edge_case_docs, edge_case_docs.limit(0))
    )
    assert result.collect() and empty_result.isEmpty()
    assert result.dtypes == empty_result.dtypes and (
        result.dtypes == edge_case_docs.dtypes or stage is corpus_pipeline.pack
    )
