"""Language-agnostic text statistics that distinguish prose from lists, all-caps text, symbols and repetition."""

import numpy as np
import pyarrow as pa

from smelthouse.llm.arrays import Lists, combine_hashes
from smelthouse.llm.words import (
    COMMON_WORDS,
    LETTER_OR_DIGIT,
    NOT_SPACE,
    HashIndex,
    Texts,
    Words,
    byte_table,
)

STATISTIC_NAMES = (
    "length",
    "word_length",
    "line_length",
    "capitals",
    "digits",
    "punctuation",
    "exclamations",
    "symbols",
    "separators",
    "common_words",
    "short_words",
    "long_words",
    "commonest_word",
    "stuttered_words",
    "repeated_words",
    "repeated_pairs",
    "repeated_phrases",
)

_COMMON_WORD_INDEX = HashIndex.of_words(COMMON_WORDS)
_PUNCTUATION, _EXCLAMATIONS = b".,;:'\"()-", b"!?"
_BYTE_CLASS_TABLES = {
    "capitals": byte_table(bytes.isupper),
    "digits": byte_table(bytes.isdigit),
    "punctuation": byte_table(lambda byte: byte in _PUNCTUATION),
    "exclamations": byte_table(lambda byte: byte in _EXCLAMATIONS),
    "symbols": byte_table(
        lambda byte: byte.isascii()
        and not (
            byte.isalnum() or byte.isspace() or byte in _PUNCTUATION + _EXCLAMATIONS
        )
    ),
}
_NEWLINE_TABLE = byte_table(lambda byte: byte == b"\n")
_SHORT_WORD, _LONG_WORD = 3, 20


def compute_text_statistics(text_array: pa.Array) -> np.ndarray:
    """Return a matrix with one row per text and one column per entry in `STATISTIC_NAMES`.

    The first three columns are log-scaled. The rest are fractions of the text's bytes or words.
    """
    texts = Texts.of(text_array)
    words = texts.lower().words(LETTER_OR_DIGIT)
    hashes = words.hashes
    word_count = np.maximum(hashes.sizes, 1)

    def count_bytes(table: bytes) -> np.ndarray:
        return np.add.reduceat(
            texts.map_bytes(table), texts.bounds[:-1], dtype=np.int32
        )

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(hashes.owners, values, len(hashes)) / word_count

    distinct, counts = hashes.counted()
    top_word_count = np.zeros(len(hashes), np.int64)
    np.maximum.at(top_word_count, distinct.owners, counts)
    prev_hashes = _lag(hashes, 1)
    bigrams = Lists(combine_hashes(prev_hashes, hashes.values), hashes.bounds)
    four_grams = Lists(combine_hashes(_lag(bigrams, 2), bigrams.values), hashes.bounds)

    stats = {
        name: count_bytes(table) / np.diff(texts.bounds)
        for name, table in _BYTE_CLASS_TABLES.items()
    } | {
        "length": np.log1p(hashes.sizes),
        "word_length": np.log1p(mean_over_words(words.lengths)),
        "line_length": np.log1p(hashes.sizes / count_bytes(_NEWLINE_TABLE)),
        "separators": _separator_share(texts, words),
        "common_words": mean_over_words(_COMMON_WORD_INDEX.holds(hashes.values)),
        "short_words": mean_over_words(words.lengths <= _SHORT_WORD),
        "long_words": mean_over_words(words.lengths >= _LONG_WORD),
        "commonest_word": np.maximum(top_word_count - 1, 0) / word_count,
        "stuttered_words": mean_over_words(hashes.values == prev_hashes),
        "repeated_words": (hashes.sizes - distinct.sizes) / word_count,
        "repeated_pairs": (hashes.sizes - bigrams.distinct().sizes) / word_count,
        "repeated_phrases": (hashes.sizes - four_grams.distinct().sizes) / word_count,
    }
    return np.column_stack([stats[name] for name in STATISTIC_NAMES])


def _separator_share(texts: Texts, words: Words) -> np.ndarray:
    """Return the fraction of whitespace-delimited tokens that contain no word, such as pipes and bullets in a menu."""
    token_starts = texts.words(NOT_SPACE).starts
    is_separator = np.ones(len(token_starts.values), bool)
    is_separator[
        np.searchsorted(token_starts.values, words.starts.values, side="right") - 1
    ] = False
    return token_starts.where(is_separator).sizes / np.maximum(token_starts.sizes, 1)


def _lag(lists: Lists, offset: int) -> np.ndarray:
    """Return the value `offset` positions before each element in its list, or 0 if there is none."""
    position = np.arange(len(lists.values)) - lists.bounds[lists.owners]
    return np.where(position >= offset, np.roll(lists.values, offset), np.uint64(0))
