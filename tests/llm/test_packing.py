"""Test power-of-two chunking and sequence packing against the reference tokenizer."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from smelthouse.llm import jobs
from smelthouse.llm.packing import (
    split_into_powers_of_two,
    bucket_by_length,
    tokenize_and_chunk,
)
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, make_documents, prose
from tests.support import assert_rows_equal

EDGE_CASE_TEXT = "It's <|endoftext|> I'LL a<|endoftext|>b, 12.5% ́x é. ≮ !'s x.'d ..., a,b.́ \x1c\x85 end."


def test_splits_into_full_chunks_then_powers_of_two():
    lengths = split_into_powers_of_two(np.array([1, 7, 8, 9, 29]), 8)
    assert lengths.to_lists().tolist() == [[1], [4, 2, 1], [8], [8, 1], [8, 8, 8, 4, 1]]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_concatenated_chunks_match_document_token_ids(spark, rng, tokenizer_dir, name):
    random_texts = [
        "".join(rng.choices([*EDGE_CASE_TEXT.split(" "), *"   .,!'|<>śé9"], k=40))
        for _ in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXT,
        prose(rng, 50),
        prose(rng, 30_000),
        *random_texts,
    ]
    token_ids = defaultdict(list)
    for chunk in (
        tokenize_and_chunk(
            make_documents(spark, texts), str(tokenizer_dir / name), 1, 64
        )
        .orderBy("doc_id", "start")
        .collect()
    ):
        assert chunk.start == len(token_ids[chunk.doc_id]) and chunk.length in (
            1,
            2,
            4,
            8,
            16,
            32,
            64,
        )
        token_ids[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
        assert (
            len(token_ids[chunk.doc_id])
            == chunk.start + chunk.length
            <= chunk.doc_tokens
        )
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / name))
    assert list(token_ids.values()) == [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for text in texts
    ]


def test_job_covers_each_token_once_with_one_sequence_per_chunk(
    spark, small_dir, tokenizer_dir
):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / jobs.PACKING_TOKENIZER))
    texts = collect_by_id(jobs.read_table(spark, small_dir, "documents"), "text")
    token_ids = {
        doc_id: np.array(
            tokenizer.encode(text, add_special_tokens=False).ids + [1], "<u4"
        )
        for doc_id, text in texts.items()
    }
    chunks = (
        jobs.packed_sequences(spark, small_dir).orderBy("doc_id", "start").collect()
    )
    token_counts = Counter()
    for chunk in chunks:
        assert (chunk.start, chunk.doc_tokens, chunk.offset) == (
            token_counts[chunk.doc_id],
            len(token_ids[chunk.doc_id]),
            0,
        )
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )
        assert chunk.length == 2**chunk.bucket <= 2048
        token_counts[chunk.doc_id] += chunk.length
    assert token_counts == {doc_id: len(tokens) for doc_id, tokens in token_ids.items()}
    assert sorted(chunk.sequence_id for chunk in chunks) == list(range(len(chunks)))


def test_batches_have_equal_token_counts_regardless_of_partitioning(
    spark, rng, tokenizer_dir
):
    docs = make_documents(spark, [prose(rng, rng.randrange(30)) for _ in range(100)])
    chunks = tokenize_and_chunk(
        docs, str(tokenizer_dir / jobs.PACKING_TOKENIZER), 1, 16
    )
    sequences = bucket_by_length(chunks, 32)
    batches = sequences.groupBy("bucket", "batch").sum("length").collect()
    last_batch = {
        bucket: max(
            batch for batch_bucket, batch, _ in batches if batch_bucket == bucket
        )
        for bucket in range(5)
    }
    assert all(
        num_tokens == 32 or (batch == last_batch[bucket] and num_tokens < 32)
        for bucket, batch, num_tokens in batches
    )
    assert_rows_equal(bucket_by_length(chunks.repartition(5), 32), sequences)


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    docs = make_documents(spark, ["a", "a", None], [1, 1, None]).withColumns(
        {"length": lit("x"), "bucket": lit(9)}
    )
    result = jobs.build_training_sequences(docs).select(
        "doc_id", "length", "sequence_id"
    )
    assert_rows_equal(result, [(None, 1, 0), (1, 2, 1), (1, 2, 2)])


def test_handles_empty_input(spark):
    assert jobs.build_training_sequences(make_documents(spark, [])).isEmpty()
