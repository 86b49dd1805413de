"""Near-duplicate document detection using MinHash LSH over word shingles.

Signatures use one hash per shingle (one-permutation hashing; Li, Owen and Zhang, 2012), and empty bins are filled by
optimal densification (Shrivastava, 2017). Documents whose signatures match on an entire band share a bucket.
Candidate edges form a star within each bucket and are verified against the full sets; see `linking`.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from smelthouse.llm.arrays import (
    Lists,
    sizes_to_offsets,
    combine_hashes,
    mix64,
    concat_ranges,
)
from smelthouse.llm.linking import cluster_by_similarity
from smelthouse.llm.words import NOT_SPACE, Texts


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH with a configurable shingle size, similarity threshold and banding.

    Two documents with similarity s share no bucket with probability about (1 - s ** rows) ** bands. With the defaults,
    this false negative rate is 2 in a million at exactly 75% similarity and 5 in a billion at 80%.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 48
    rows: int = 5

    def shingles(self, texts: pa.Array) -> Lists:
        """Return each text's set of shingle hashes. A non-blank text shorter than a shingle yields one shingle."""
        word_hashes = Texts.of(texts).lower().words(NOT_SPACE).hashes
        padding = self.shingle_words - 1
        offsets = sizes_to_offsets(word_hashes.sizes + padding)
        padded = np.zeros(offsets[-1] + padding, np.uint64)
        padded[concat_ranges(offsets[:-1], word_hashes.sizes)] = word_hashes.values

        hashes = padded[: offsets[-1]]
        for shift in range(1, self.shingle_words):
            hashes = combine_hashes(hashes, padded[shift : shift + offsets[-1]])
        counts = np.maximum(word_hashes.sizes - padding, word_hashes.sizes > 0)
        return Lists(
            hashes[concat_ranges(offsets[:-1], counts)], sizes_to_offsets(counts)
        ).distinct()

    def signatures(self, sets: Lists) -> np.ndarray:
        """Compute a signature of `bands * rows` min-hashes per set. Empty sets get all zeros."""
        width = self.bands * self.rows
        # The high bits determine the bin, so in a sorted set the first value in each bin is its minimum.
        bins = ((sets.values >> np.uint64(32)).view(np.int64) * width) >> 32
        min_indices = np.flatnonzero(sets.run_starts(bins))
        min_hashes = np.zeros((len(sets), width), np.uint64)
        is_filled = np.zeros(min_hashes.shape, bool)
        min_hashes[sets.owners[min_indices], bins[min_indices]] = sets.values[
            min_indices
        ]
        is_filled[sets.owners[min_indices], bins[min_indices]] = True

        set_ids, empty_bins = np.nonzero(~is_filled & (sets.sizes > 0)[:, None])
        for bin_mapping in _densification_bin_order(width):
            if not len(empty_bins):
                break
            source_bins = bin_mapping[empty_bins]
            can_fill = is_filled[set_ids, source_bins]
            min_hashes[set_ids[can_fill], empty_bins[can_fill]] = min_hashes[
                set_ids[can_fill], source_bins[can_fill]
            ]
            set_ids = set_ids[~can_fill]
            empty_bins = empty_bins[~can_fill]
        return min_hashes

    def band_keys(self, sets: Lists) -> Lists:
        """Hash each band of each set's signature into an LSH bucket key. Empty sets get no keys."""
        banded = self.signatures(sets)[sets.sizes > 0].reshape(
            -1, self.bands, self.rows
        )
        keys = mix64(np.arange(self.bands))
        for row in range(self.rows):
            keys = combine_hashes(keys, banded[:, :, row])
        return Lists(keys.ravel(), sizes_to_offsets((sets.sizes > 0) * self.bands))


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    Text is split on ASCII whitespace, with ASCII letters lowercased. Documents are linked if their shingle sets meet
    the similarity threshold. `component_id` is the smallest id in the connected component, and that document is kept.

    Null or blank text has no shingles and never matches. Rows with a null id have no component and are kept. Rows
    with the same id belong to the same component. Other columns are ignored.
    """
    clusters = cluster_by_similarity(
        docs, minhash.shingles, minhash.band_keys, minhash.percent
    )
    components = clusters.toDF("doc_id", "n_shingles", "component_id")
    return components.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows of `docs` that `find_near_duplicates` marks as `kept`, preserving all columns."""
    duplicate_ids = (
        find_near_duplicates(docs, minhash)
        .where("NOT kept")
        .select("doc_id")
        .hint("shuffle_hash")
    )
    docs_with_id = docs.where("doc_id IS NOT NULL")
    deduplicated = docs_with_id.join(
        duplicate_ids, docs_with_id["doc_id"] == duplicate_ids["doc_id"], "anti"
    )
    return deduplicated.union(docs.where("doc_id IS NULL"))


@cache
def _densification_bin_order(width: int) -> np.ndarray:
    """Return the densification probe order: row t holds the source bin that each bin tries on attempt t.

    Each bin has its own pseudo-random probe sequence, which is the same for all documents.
    """
    return np.argsort(mix64(np.arange(width * width)).reshape(width, width), axis=0)
