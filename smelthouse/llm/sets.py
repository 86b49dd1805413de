"""Similarity functions for sets of 64-bit hashes, represented as sorted, deduplicated `Lists`."""

import numpy as np
import pyarrow as pa
import xxhash

from smelthouse.llm.arrays import Lists, sizes_to_offsets

# Small sets are more sensitive to collisions, so they get more bits per item, up to `_MODEST_WIDTH` bits in total.
_BITS_PER_ITEM = 2
_BITS_PER_ITEM_IF_SMALL = 16
_MODEST_WIDTH = 2048


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Count the items present in both sets."""
    merged = np.concatenate([left, right])
    merged.sort(kind="stable")
    return int(np.count_nonzero(merged[1:] == merged[:-1]))


def jaccard(left: np.ndarray, right: np.ndarray) -> float:
    """Return the Jaccard similarity (intersection over union), or 1 if both sets are empty."""
    overlap = intersection_size(left, right)
    union_size = len(left) + len(right) - overlap
    return overlap / union_size if union_size else 1.0


def are_similar(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    """Return whether the Jaccard similarity is at least `percent`, exiting early if the set sizes rule it out."""
    if 100 * min(len(left), len(right)) < percent * max(len(left), len(right)):
        return False
    overlap = intersection_size(left, right)
    return 100 * overlap >= percent * (len(left) + len(right) - overlap)


def hash_sets(sets: Lists) -> list[bytes]:
    """Return a 128-bit hash of each set."""
    return [xxhash.xxh3_128_digest(sets[i]) for i in range(len(sets))]


def build_parity_bitmaps(sets: Lists) -> pa.Array:
    """Build a bitmap of power-of-two width for each set by toggling one bit per item.

    Shared items toggle the same bits, so the Hamming distance between two bitmaps is a lower bound on the size of
    the sets' symmetric difference.
    """
    min_widths = np.maximum(
        _BITS_PER_ITEM * sets.sizes,
        np.clip(_BITS_PER_ITEM_IF_SMALL * sets.sizes, 8, _MODEST_WIDTH),
    )
    widths = 2 ** np.ceil(np.log2(min_widths)).astype(np.int64)
    offsets = sizes_to_offsets(widths)
    bit_indices = offsets[sets.owners] + (
        sets.values.view(np.int64) & (widths[sets.owners] - 1)
    )
    parity = np.bincount(bit_indices, minlength=offsets[-1]).astype(np.uint8) & 1
    return Lists(np.packbits(parity, bitorder="little"), offsets // 8).to_binary()


class Bitmap:
    """A bitmap from `build_parity_bitmaps`, deserialized for comparison."""

    __slots__ = ("bits", "width")

    def __init__(self, content: bytes):
        self.bits = int.from_bytes(content, "little")
        self.width = 8 * len(content)

    def least_difference(self, other: "Bitmap") -> int:
        """Return a lower bound on the size of the symmetric difference of the two sets."""
        diff_bits = self.bits ^ other.bits
        if self.width != other.width:
            min_width, width = sorted((self.width, other.width))
            while width > min_width:
                width //= 2
                diff_bits = (diff_bits >> width) ^ (diff_bits & ((1 << width) - 1))
        return diff_bits.bit_count()
