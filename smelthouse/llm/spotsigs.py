"""Boilerplate-resistant fingerprints for near-duplicate detection (SpotSigs; Theobald et al., SIGIR 2008).

A signature is an anchor word (an article or a form of "to be") followed by a short chain of content words.
Anchors are frequent in sentences and rare in menus and banners. A fingerprint is the set of a text's signatures.
"""

import base64
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, floor, log2

from smelthouse.llm.arrays import (
    Lists,
    sizes_to_offsets,
    combine_hashes,
    mix64,
    concat_ranges,
)
from smelthouse.llm.batches import BatchColumns, with_text_columns
from smelthouse.llm.linking import cluster_by_similarity
from smelthouse.llm.sets import jaccard
from smelthouse.llm.words import COMMON_WORDS, LETTER_OR_DIGIT, HashIndex, Texts
from smelthouse.storage.scratch import scratch_table

# Articles and forms of "to be" in English, French, German and Spanish.
ANCHORS = """
    a an the is are was were be been
    le la les un une est sont
    der die das den dem ein eine ist sind
    el los las una es son
""".split()


@dataclass(frozen=True)
class SpotSigs:
    """Extracts signatures by taking `chain_length` steps of `spot_distance` words, skipping stop words after each step.

    Every word before a text's first anchor, or more than `longest_gap` words after the previous one, acts as a
    fallback anchor. This ensures the whole text is covered, including lists and text in other languages.
    """

    anchors: tuple[str, ...] = tuple(ANCHORS)
    stop_words: tuple[str, ...] = tuple(COMMON_WORDS)
    spot_distance: int = 2
    chain_length: int = 3
    longest_gap: int = 40

    def signatures(self, texts: pa.Array) -> Lists:
        """Return the distinct signature hashes of each text. Chains are truncated at the end of the text."""
        words = Texts.of(texts).lower().words(LETTER_OR_DIGIT).hashes
        word_count = len(words.values)
        positions = np.arange(word_count)
        last_anchor = np.maximum.accumulate(
            np.where(self._anchors.holds(words.values), positions, -1)
        )
        is_fallback_anchor = (last_anchor < words.bounds[words.owners]) | (
            positions - last_anchor > self.longest_gap
        )
        chain_starts = Lists(positions, words.bounds).where(
            (last_anchor == positions) | is_fallback_anchor
        )

        content_positions = np.append(
            np.flatnonzero(~self._stop_words.holds(words.values)), word_count
        )
        hashes = np.append(words.values, np.uint64(0))
        text_ends = words.bounds[1:][chain_starts.owners]
        signatures = hashes[chain_starts.values]
        cursors = chain_starts.values
        for _ in range(self.chain_length):
            cursors = content_positions[
                np.searchsorted(
                    content_positions,
                    np.minimum(cursors + self.spot_distance, word_count),
                )
            ]
            signatures = combine_hashes(
                signatures, hashes[np.where(cursors < text_ends, cursors, word_count)]
            )
        return Lists(signatures, chain_starts.bounds).distinct()

    @cached_property
    def _anchors(self) -> HashIndex:
        return HashIndex.of_words(self.anchors)

    @cached_property
    def _stop_words(self) -> HashIndex:
        return HashIndex.of_words(self.stop_words + self.anchors)


def with_fingerprints(
    docs: DataFrame,
    fingerprint_cols: Mapping[str, str] | None = None,
    similarity_cols: Mapping[str, tuple[str, str]] | None = None,
    extractor: SpotSigs = SpotSigs(),
) -> DataFrame:
    """Add fingerprint and pairwise similarity columns to `docs`, without a shuffle.

    `fingerprint_cols` maps each output column to a text column and defaults to `{"fingerprint": "text"}`. A
    fingerprint is the Base64 encoding of the sorted signatures, so identical texts have identical fingerprints.
    `similarity_cols` maps each output column to two text columns whose fingerprints are compared by Jaccard similarity.

    Texts that are null or have no words get the empty fingerprint, which has similarity 1 to itself and 0 to any other.
    Other columns are preserved unless their names collide with the output columns.
    """
    fingerprint_cols = (
        {"fingerprint": "text"} if fingerprint_cols is None else dict(fingerprint_cols)
    )
    similarity_cols = dict(similarity_cols or {})
    input_cols = list(
        dict.fromkeys(
            [
                *fingerprint_cols.values(),
                *(name for pair in similarity_cols.values() for name in pair),
            ]
        )
    )

    def fingerprint_batch(*columns: pa.Array) -> BatchColumns:
        sets = dict(zip(input_cols, map(extractor.signatures, columns)))
        rows = range(len(columns[0]))
        fingerprints = (
            [base64.b64encode(sets[name][row]).decode() for row in rows]
            for name in fingerprint_cols.values()
        )
        similarities = (
            [jaccard(sets[left][row], sets[right][row]) for row in rows]
            for left, right in similarity_cols.values()
        )
        return [*fingerprints, *similarities]

    schema = [
        *(f"`{name}` string" for name in fingerprint_cols),
        *(f"`{name}` double" for name in similarity_cols),
    ]
    return with_text_columns(docs, fingerprint_batch, ", ".join(schema), input_cols)


def fingerprint_similarity(left: str, right: str) -> float:
    """Return the Jaccard similarity of two Base64-encoded fingerprints."""
    return jaccard(
        *(
            np.frombuffer(base64.b64decode(fingerprint), np.uint64)
            for fingerprint in (left, right)
        )
    )


def cluster_similar_documents(
    docs: DataFrame,
    percent: int = 75,
    extractor: SpotSigs = SpotSigs(),
    ranked_signatures: int = 500_000,
) -> DataFrame:
    """Return each row's `doc_id`, `n_signatures` and `class_id`, the smallest id in its connected component.

    Documents are linked if their fingerprint similarity is at least `percent`. Two filters prune most candidate
    pairs without false negatives. The length filter partitions sets by size and only compares compatible sizes.
    Within a partition, the prefix filter indexes each set by just enough of its rarest signatures that any similar
    set must share one. Up to `ranked_signatures` of the most frequent signatures are ordered by count and the rest
    by hash; this setting only affects performance.

    Texts without words are never linked. Rows with a null id get no cluster, and rows with the same id share one.
    """
    frequent_signatures = _collect_frequent_signatures(
        docs, extractor, ranked_signatures
    )
    key_fn = partial(
        _build_prefix_filter_keys,
        ranking=_SignatureRanking(frequent_signatures),
        percent=percent,
    )
    return cluster_by_similarity(docs, extractor.signatures, key_fn, percent).toDF(
        "doc_id", "n_signatures", "class_id"
    )


def _collect_frequent_signatures(
    docs: DataFrame, extractor: SpotSigs, limit: int
) -> np.ndarray:
    """Collect up to `limit` of the most frequent signatures by ascending count. A log2 histogram sets the cutoff."""
    signatures_df = with_text_columns(
        docs, lambda texts: [extractor.signatures(texts).to_lists()], "set array<long>"
    )
    counts_df = (
        signatures_df.select(explode("set").alias("signature"))
        .groupBy("signature")
        .count()
        .where("count > 3")
    )
    counts_df = scratch_table(
        counts_df.withColumn("magnitude", floor(log2("count"))), "signatures"
    )
    histogram = dict(counts_df.groupBy("magnitude").count().collect())
    top_buckets = [
        cutoff
        for cutoff in histogram
        if sum(size for bucket, size in histogram.items() if bucket >= cutoff) <= limit
    ]
    table = counts_df.where(col("magnitude").isin(top_buckets)).toArrow()
    return (
        table.sort_by("signature")
        .sort_by("count")["signature"]
        .to_numpy()
        .view(np.uint64)
    )


@dataclass(frozen=True)
class _SignatureRanking:
    """Signatures in rank order. The index is built lazily on the executors because it is much larger than the array."""

    signatures: np.ndarray

    @cached_property
    def index(self) -> HashIndex:
        return HashIndex(self.signatures)


def _build_prefix_filter_keys(
    sets: Lists, ranking: _SignatureRanking, percent: int
) -> Lists:
    """Hash each set's rarest signatures with its own length partition and that of its largest possible match."""
    ranks = ranking.index.positions(sets.values) + 1
    sorted_signatures = sets.values[
        np.argsort(sets.owners * (len(ranking.signatures) + 1) + ranks, kind="stable")
    ]
    min_overlap = -(-sets.sizes * percent // 100)
    prefix_lengths = np.minimum(sets.sizes - min_overlap + 1, sets.sizes)
    prefixes = Lists(
        sorted_signatures[concat_ranges(sets.bounds[:-1], prefix_lengths)],
        sizes_to_offsets(prefix_lengths),
    )

    bin_edges = [1]
    while bin_edges[-1] < 2**40:
        bin_edges.append(max(2 * bin_edges[-1], bin_edges[-1] * 100 // percent + 1))
    partitions = np.searchsorted(
        bin_edges,
        np.column_stack([sets.sizes, sets.sizes * 100 // percent]),
        side="right",
    )
    partitions = partitions[prefixes.owners]
    keys = combine_hashes(mix64(partitions), prefixes.values[:, None])
    is_distinct_partition = np.diff(partitions, prepend=-1) != 0
    return Lists(keys.ravel(), 2 * prefixes.bounds).where(is_distinct_partition.ravel())
