"""Test the batched Viterbi encoder and the decoder against the SentencePiece library."""

import struct

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from smelthouse.llm import jobs
from smelthouse.llm.arrays import Lists
from smelthouse.llm.sentence_pieces import PieceCodec, decode_pieces, encode_pieces
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, make_documents, prose
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def model_path(tokenizer_dir):
    return tokenizer_dir / jobs.PIECE_MODEL


def field(field_number: int, payload: bytes) -> bytes:
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def build_random_model(rng, kind: int) -> bytes:
    """Build a serialised test model with random pieces over a small alphabet, random scores and no byte fallback."""
    vocab = sorted(
        {
            rng.choice(["", "▁"]) + "".join(rng.choices("abcé", k=rng.randint(1, 4)))
            for _ in range(150)
        }
        | {"▁", *"abcé"}
    )
    pieces = [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3)] + [
        (text, -rng.uniform(1, 9), 1) for text in vocab
    ]
    piece_protos = (
        field(1, text.encode())
        + b"\x15"
        + struct.pack("<f", score)
        + bytes([0x18, piece_type])
        for text, score, piece_type in pieces
    )
    return (
        b"".join(field(1, piece) for piece in piece_protos)
        + field(2, bytes([0x18, kind]))
        + field(3, field(1, b"identity"))
    )


def test_public_bpe_model_encoding_and_decoding_match_sentencepiece(rng, model_path):
    reference = SentencePieceProcessor(str(model_path))
    codec = PieceCodec(model_path.read_bytes())
    random_ids = [
        [
            rng.randrange(rng.choice([300, 2000, 32_000]))
            for _ in range(rng.randrange(12))
        ]
        for _ in range(3000)
    ]
    random_texts = [
        "".join(rng.choices("  =-.\n\taaeeinst▁é0漢\U00010348", k=60))
        for _ in range(500)
    ]
    texts = [
        *reference.decode(random_ids),
        *random_texts,
        *EDGE_CASE_TEXTS[1:],
        " " * 70,
        "=" * 999,
        "the" * 700,
        prose(rng, 20_000),
    ]
    expected = reference.encode(texts)
    assert codec.encode(pa.array(texts)).to_lists().tolist() == expected
    ids_with_special_tokens = [[1, *ids, 0, 2] for ids in expected]
    assert codec.decode(
        Lists.from_arrow(pa.array(ids_with_special_tokens))
    ).tolist() == reference.decode(ids_with_special_tokens)


def test_bpe_with_random_merge_order_matches_sentencepiece(rng):
    for _ in range(5):
        model = build_random_model(rng, kind=2)
        texts = [
            "".join(rng.choices("aaabbbcccéé z", k=rng.randrange(60)))
            for _ in range(300)
        ]
        expected = SentencePieceProcessor(model_proto=model).encode(texts)
        assert PieceCodec(model).encode(pa.array(texts)).to_lists().tolist() == expected


def test_unigram_segmentation_likelihood_matches_sentencepiece(rng):
    model = build_random_model(rng, kind=1)
    reference = SentencePieceProcessor(model_proto=model)
    texts = [
        "".join(rng.choices("aaabbbcccéé z", k=rng.randrange(60))) for _ in range(1000)
    ]
    for ids, expected in zip(
        PieceCodec(model).encode(pa.array(texts)).to_lists().tolist(),
        reference.encode(texts),
    ):
        # Segmentations with the same pieces in a different order tie on score; floating-point rounding breaks the tie.
        assert sorted(ids) == sorted(expected) and reference.decode(
            ids
        ) == reference.decode(expected)


def test_job_encodes_full_documents(spark, small_dir, model_path):
    reference = SentencePieceProcessor(str(model_path))
    token_ids = {
        doc_id: reference.encode(text)
        for doc_id, text in collect_by_id(
            jobs.read_table(spark, small_dir, "documents"), "text"
        ).items()
    }
    actual = collect_by_id(
        jobs.piece_encodings(spark, small_dir), "ids", "n_tokens", "round_trip"
    )
    assert actual == {
        doc_id: (expected, len(expected), True)
        for doc_id, expected in token_ids.items()
    }


def test_round_trip_handles_edge_case_rows_and_column_name_collisions(
    spark, model_path
):
    doc_ids = [None, 1] * len(EDGE_CASE_TEXTS)
    docs = make_documents(spark, EDGE_CASE_TEXTS * 2, doc_ids).withColumn(
        "ids", lit("replaced")
    )
    decoded = decode_pieces(encode_pieces(docs, str(model_path)), str(model_path))
    assert_rows_equal(
        decoded,
        [(doc_id, text or "") for doc_id, text in zip(doc_ids, EDGE_CASE_TEXTS * 2)],
    )


def test_decode_rejects_out_of_vocabulary_ids(rng):
    with pytest.raises(ValueError, match="outside the vocabulary"):
        PieceCodec(build_random_model(rng, kind=1)).decode(
            Lists.from_arrow(pa.array([[5, 9999]]))
        )


def test_handles_empty_input(spark, model_path):
    assert decode_pieces(
        encode_pieces(make_documents(spark, []), str(model_path)), str(model_path)
    ).isEmpty()
