"""Cache token ids by word to avoid re-encoding, since most words in a text have been seen before."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from smelthouse.llm.arrays import Lists, sizes_to_offsets, concat_ranges
from smelthouse.llm.words import Words

_SLOT_BITS = 22
_MOST_IDS = 2**23


class WordCache:
    """A direct-mapped cache of token ids, keyed by 64-bit word hash and limited to about 100 MB.

    Each word maps to one slot and evicts any existing entry. The cache contents affect only speed, not results.
    """

    def __init__(self, encode: Callable[[pa.Array], Lists]):
        self._encode = encode
        self._forget()

    def ids(self, words: Words) -> Lists:
        """Return the token ids of each text, concatenated in word order."""
        if self._used > _MOST_IDS:
            self._forget()
        hashes = words.hashes.values
        slots = (hashes >> np.uint64(64 - _SLOT_BITS)).view(np.int64)
        entries = self._slots[slots]
        misses = np.flatnonzero(entries["hash"] != hashes)
        if len(misses):
            _, first_indices, inverse = np.unique(
                hashes[misses], return_index=True, return_inverse=True
            )
            new_entries = self._learn(words, misses[first_indices])
            self._slots[slots[misses[first_indices]]] = new_entries
            entries[misses] = new_entries[inverse]
        ids = Lists(
            self._ids[concat_ranges(entries["start"], entries["size"])],
            sizes_to_offsets(entries["size"]),
        )
        return ids.joined(words.starts.bounds)

    def _learn(self, words: Words, indices: np.ndarray) -> np.ndarray:
        lengths = words.lengths[indices]
        content = np.frombuffer(words.texts.content, np.uint8)[
            concat_ranges(words.starts.values[indices], lengths)
        ]
        ids = self._encode(
            Lists(content, sizes_to_offsets(lengths)).to_binary().cast(pa.string())
        )

        start, self._used = self._used, self._used + len(ids.values)
        if self._used > len(self._ids):
            self._ids = np.concatenate(
                [self._ids[:start], np.zeros(len(ids.values), np.int32)]
            )
        self._ids[start : self._used] = ids.values
        entries = np.zeros(len(indices), self._slots.dtype)
        entries["hash"], entries["size"] = words.hashes.values[indices], ids.sizes
        entries["start"] = start + ids.bounds[:-1]
        return entries

    def _forget(self) -> None:
        self._slots = np.zeros(
            2**_SLOT_BITS,
            [("hash", np.uint64), ("start", np.int32), ("size", np.int32)],
        )
        self._ids = np.zeros(_MOST_IDS, np.int32)
        self._used = 0
