"""Batched SentencePiece encoding and decoding that matches the output of the SentencePiece library.

The library is only used to load the model and normalize text. Segmentation uses the batched search in `viterbi`.
"""

from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from smelthouse.llm.arrays import Lists
from smelthouse.llm.batches import (
    BatchColumns,
    map_batches,
    slice_by_sizes,
    with_text_columns,
)
from smelthouse.llm.piece_vocabulary import SPACE, Vocabulary
from smelthouse.llm.viterbi import Segmenter
from smelthouse.llm.word_cache import WordCache
from smelthouse.llm.words import Texts, Words


class PieceCodec:
    """Encodes and decodes batches of texts using a serialized unigram or BPE model."""

    def __init__(self, model: bytes):
        self._vocabulary = Vocabulary.parse(model)
        segmenter = Segmenter(self._vocabulary)
        self._cache = WordCache(
            lambda words: segmenter.encode(pc.replace_substring(words, " ", SPACE))
        )
        self._begins_word = np.array(
            [piece.startswith(SPACE) for piece in self._vocabulary.pieces]
        )

    def encode(self, texts: pa.Array) -> Lists:
        """Return each text's token ids. Texts are split before each run of spaces; each distinct word is segmented once."""
        normalize = self._vocabulary.processor.normalize
        text_bytes = Lists.from_arrow(
            pa.array(
                [normalize(text).replace(SPACE, " ") for text in texts.tolist()],
                pa.string(),
            )
        )
        is_space = text_bytes.values == ord(" ")
        is_word_start = is_space & ~np.roll(is_space, 1)
        is_word_start[text_bytes.bounds[:-1][text_bytes.sizes > 0]] = True
        starts = np.flatnonzero(is_word_start)
        starts_by_text = Lists(starts, np.searchsorted(starts, text_bytes.bounds))
        lengths = np.diff(starts, append=len(is_space))
        return self._cache.ids(
            Words(
                Texts(text_bytes.values.tobytes(), text_bytes.bounds),
                starts_by_text,
                lengths,
            )
        )

    def decode(self, ids: Lists) -> pa.Array:
        """Decode each list of token ids. Control pieces are skipped, and invalid UTF-8 is replaced with U+FFFD."""
        surfaces = self._vocabulary.surfaces
        if not ((ids.values >= 0) & (ids.values < len(surfaces))).all():
            raise ValueError("an id is null or lies outside the vocabulary")
        ids = ids.where(surfaces.sizes[ids.values] > 0)
        prefix_lengths = np.zeros(len(ids), np.int64)
        if self._vocabulary.adds_prefix:
            prefix_lengths[ids.sizes > 0] = self._begins_word[
                ids.values[ids.bounds[:-1][ids.sizes > 0]]
            ]
        text_bytes = surfaces.take(ids.values).joined(ids.bounds)
        texts = (
            text_bytes[i][offset:].tobytes().decode(errors="replace")
            for i, offset in enumerate(prefix_lengths)
        )
        return pa.array(list(texts), pa.string())


def encode_pieces(docs: DataFrame, model_path: str, verify: bool = False) -> DataFrame:
    """Tokenize each full text and add `ids` and `n_tokens` columns, without a shuffle.

    If `verify` is set, a `round_trip` column reports whether decoding the ids reproduces the text. It is false for
    characters that are changed by normalization or are out of vocabulary, and for a literal U+2581, which
    SentencePiece treats as a space.

    Null or empty texts produce no ids. Identical texts get identical ids. Other columns are preserved unless their
    names collide with the output columns. `model_path` only needs to be accessible from the driver.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())

    def encode_batch(texts: pa.Array) -> BatchColumns:
        codec = _get_cached_codec(model.value)
        ids = codec.encode(texts)
        return [ids.to_lists(), ids.sizes] + (
            [pc.equal(codec.decode(ids), texts)] if verify else []
        )

    return with_text_columns(
        docs,
        encode_batch,
        "ids array<int>, n_tokens long" + (", round_trip boolean" if verify else ""),
    )


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode `ids`, returning `doc_id` and `text`. A null array decodes to an empty string; unknown ids raise an error."""
    model = encoded_df.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )

    def decode_batch(batch: pa.RecordBatch) -> Iterator[BatchColumns]:
        for rows in slice_by_sizes(
            batch["ids"].value_lengths().fill_null(0).to_numpy()
        ):
            yield batch["doc_id"][rows], _get_cached_codec(model.value).decode(
                Lists.from_arrow(batch["ids"][rows])
            )

    input_df = encoded_df.select(
        col("doc_id").cast("long"), col("ids").cast("array<int>")
    )
    return map_batches(input_df, decode_batch, "doc_id long, text string")


@lru_cache(maxsize=1)
def _get_cached_codec(model: bytes) -> PieceCodec:
    """Return a codec cached per Python worker, so its lookup tables and word cache are reused across tasks."""
    return PieceCodec(model)
