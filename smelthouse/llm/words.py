"""Vectorised word splitting and hashing for batches of texts, without creating a Python object per word."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from smelthouse.llm.arrays import (
    GOLDEN_RATIO_64,
    Lists,
    sizes_to_offsets,
    combine_hashes,
    mix64,
    concat_ranges,
)

# The most common stop words in English, French, German and Spanish.
COMMON_WORDS = """
    the of and to a in is that it for on was with as be by this are at from an or not but he she we you they i
    de la le et les des en un du une est que pour dans qui au par sur pas avec il elle
    der die und den von zu das mit sich für auf ist im nicht dem eine ein als er sie
    el y los se del las por con para una no su es al lo
""".split()

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_MAX_SLOT_BITS = 22


def byte_table(func: Callable[[bytes], int]) -> bytes:
    """Build a lookup table for `Texts.map_bytes` by applying `func` to every possible byte."""
    return bytes(func(bytes([byte])) for byte in range(256))


NOT_SPACE = byte_table(lambda byte: not byte.isspace())
LETTER_OR_DIGIT = byte_table(lambda byte: byte.isalnum() or not byte.isascii())


@dataclass(frozen=True)
class Texts:
    """UTF-8 texts concatenated into one buffer. Each is newline-terminated, so no word spans two texts."""

    content: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Texts":
        """Build the buffer from an array of non-null texts."""
        terminated = Lists.from_arrow(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        )
        return cls(terminated.values.tobytes(), terminated.bounds)

    def lower(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return Texts(self.content.lower(), self.bounds)

    def map_bytes(self, table: bytes) -> np.ndarray:
        """Map each byte through the lookup `table`."""
        return np.frombuffer(self.content.translate(table), np.uint8)

    def words(self, is_word_byte: bytes | np.ndarray) -> "Words":
        """Split into words: maximal runs of the bytes selected by a lookup table or boolean mask."""
        mask = (
            self.map_bytes(is_word_byte).view(bool)
            if isinstance(is_word_byte, bytes)
            else is_word_byte
        )
        starts, ends = (
            np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T.copy()
        )
        return Words(
            self, Lists(starts, np.searchsorted(starts, self.bounds)), ends - starts
        )

    def hash_spans(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each span, reading eight bytes at a time."""
        windows = np.ndarray(
            len(self.content) + 1, "<u8", self.content + bytes(8), strides=1
        )
        hashes = (
            mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.astype(np.uint64) * GOLDEN_RATIO_64
        )
        long_spans = np.flatnonzero(lengths > 8)
        if len(long_spans):
            num_extra = (lengths[long_spans] - 1) // 8
            spans = np.repeat(long_spans, num_extra)
            offsets = 8 * concat_ranges(1, num_extra)
            chunks = (
                windows[starts[spans] + offsets]
                & _LOW_BYTE_MASKS[np.minimum(lengths[spans] - offsets, 8)]
            )
            hashes[long_spans] += np.add.reduceat(
                combine_hashes(mix64(offsets), chunks), sizes_to_offsets(num_extra)[:-1]
            )
        return hashes


@dataclass(frozen=True)
class Words:
    """The words of each text, stored as byte offsets and lengths."""

    texts: Texts
    starts: Lists
    lengths: np.ndarray

    @cached_property
    def hashes(self) -> Lists:
        """The hashes of each text's words, in order."""
        return Lists(
            self.texts.hash_spans(self.starts.values, self.lengths), self.starts.bounds
        )


class HashIndex:
    """A static index from hash to list position, optimised for bulk lookups that mostly miss."""

    def __init__(self, hashes: np.ndarray):
        self._order = np.argsort(hashes, kind="stable")
        self._sorted = hashes[self._order]
        slot_bits = min(len(hashes).bit_length() + 5, _MAX_SLOT_BITS)
        self._shift = np.uint64(64 - slot_bits)
        slots, first_indices = np.unique(
            (self._sorted >> self._shift).view(np.int64), return_index=True
        )
        self._first = np.zeros(2**slot_bits, np.int32)
        self._is_used = np.zeros(2**slot_bits, bool)
        self._first[slots], self._is_used[slots] = first_indices, True

    @classmethod
    def of_words(cls, words: Iterable[str]) -> "HashIndex":
        """Build an index of `words`, keyed by the same hashes as `Words.hashes`."""
        return cls(
            Texts.of(pa.array(list(words), pa.string())).words(NOT_SPACE).hashes.values
        )

    def positions(self, queries: np.ndarray) -> np.ndarray:
        """Return the first position of each query hash in the indexed list, or -1 if it is absent.

        The leading bits of a hash select where to start probing the sorted hashes, so few comparisons are needed.
        """
        result = np.full(len(queries), -1)
        slots = (queries >> self._shift).view(np.int64)
        pending = np.flatnonzero(self._is_used[slots])
        cursors = self._first[slots[pending]].astype(np.int64)
        while len(pending):
            candidates = self._sorted[cursors]
            targets = queries[pending]
            is_match = candidates == targets
            result[pending[is_match]] = self._order[cursors[is_match]]
            keep_probing = (candidates < targets) & (cursors + 1 < len(self._sorted))
            pending = pending[keep_probing]
            cursors = cursors[keep_probing] + 1
        return result

    def holds(self, queries: np.ndarray) -> np.ndarray:
        """Return whether each query hash is in the index."""
        return self.positions(queries) >= 0
