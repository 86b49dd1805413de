"""NumPy helpers for hashing and for ragged arrays stored as flat values with offsets."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays of hashes element-wise. The result depends on argument order."""
    return mix64(first * GOLDEN_RATIO_64 + second)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `sizes[i]` consecutive integers starting at each `starts[i]`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_sorted_indices(sorted_keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query value in `sorted_keys`, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(queries.shape, -1)
    indices = np.minimum(np.searchsorted(sorted_keys, queries), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == queries, indices, -1)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


@dataclass(frozen=True)
class Lists:
    """A ragged array in which list i is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, array: pa.Array) -> "Lists":
        """Build from the elements of Arrow lists or the bytes of Arrow strings. Nulls become empty lists."""
        if pa.types.is_list(array.type) or pa.types.is_large_list(array.type):
            sizes = array.value_lengths().fill_null(0).to_numpy()
            return cls(
                array.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)
            )
        array = array.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = array.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, number: int) -> np.ndarray:
        return self.values[self.bounds[number] : self.bounds[number + 1]]

    @cached_property
    def sizes(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def take(self, indices: np.ndarray) -> "Lists":
        """Select the lists at `indices`, in the given order."""
        sizes = self.sizes[indices]
        return Lists(
            self.values[concat_ranges(self.bounds[indices], sizes)],
            sizes_to_offsets(sizes),
        )

    def where(self, mask: np.ndarray) -> "Lists":
        """Filter each list with a boolean mask over the flat values."""
        positions = np.flatnonzero(mask)
        return Lists(self.values[positions], np.searchsorted(positions, self.bounds))

    def joined(self, group_offsets: np.ndarray) -> "Lists":
        """Concatenate the lists between each pair of consecutive `group_offsets`."""
        return Lists(self.values, self.bounds[group_offsets])

    def counted(self) -> tuple["Lists", np.ndarray]:
        """Return the distinct values of each list in ascending order, with their counts in that list."""
        sorted_lists = Lists(self.values.copy(), self.bounds)
        for index in range(len(self)):
            sorted_lists[index].sort()
        is_run_start = sorted_lists.run_starts(sorted_lists.values)
        return sorted_lists.where(is_run_start), np.diff(
            np.flatnonzero(is_run_start), append=len(is_run_start)
        )

    def distinct(self) -> "Lists":
        """Sort and deduplicate each list."""
        return self.counted()[0]

    def run_starts(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the values that start a list or whose key differs from the previous key."""
        is_run_start = np.ones(len(keys), bool)
        is_run_start[1:] = keys[1:] != keys[:-1]
        is_run_start[self.bounds[:-1][self.sizes > 0]] = True
        return is_run_start

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array. Hashes are reinterpreted as signed because Spark has no unsigned type."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(
            pa.array(self.bounds, pa.int32()), pa.array(values)
        )

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each list."""
        buffers = [
            None,
            pa.py_buffer(self.bounds * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )
