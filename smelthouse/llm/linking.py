"""Cluster similar documents, using blocking keys to group candidates into buckets.

Every edge is verified against the full sets. Similar documents that share a bucket always end up in the same
cluster, although most pairs are never compared:

1. Documents with identical sets are deduplicated to one representative.
2. A bucket's hub is its smallest id. Buckets with the same hub are merged into a star of distinct documents. Each
   document is compared with the hubs it shares the most buckets with, which resolves most stars.
3. If a star still spans several clusters, members outside its largest cluster search for matches in other clusters.
   Size and bitmap filters prune most candidates with no false negatives. Each member tries its top few candidates.
   If it remains outside and has untried candidates, it tries more on each pass until they are exhausted.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from functools import partial
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    max_by,
    struct,
    xxhash64,
)

from smelthouse.llm.arrays import Lists
from smelthouse.llm.batches import (
    BatchColumns,
    map_batches,
    slice_by_bytes,
    with_text_columns,
)
from smelthouse.llm.buckets import join_bucket_entries, build_comparison_blocks
from smelthouse.llm.sets import Bitmap, are_similar, hash_sets, build_parity_bitmaps
from smelthouse.operators.components import connected_components
from smelthouse.operators.joins import Dimension, lookup, lookup_dimensions
from smelthouse.operators.lanes import SALT, Lanes
from smelthouse.operators.ranking import first_per_key, top_per_key
from smelthouse.storage.scratch import scratch_table

SetExtractor = Callable[[pa.Array], Lists]
KeyExtractor = Callable[[Lists], Lists]

_MAX_HUBS_PER_DOCUMENT = 2
_BLOCK_SIZE = 1024
_FIRST_REACH = 8
_SEARCH_GROWTH_FACTOR = 16


def cluster_by_similarity(
    docs: DataFrame, sets_of: SetExtractor, keys_of: KeyExtractor, percent: int
) -> DataFrame:
    """Return `doc_id`, `set_size` and `class_id` (the smallest id in its cluster) for each row of `docs`.

    `sets_of` converts texts to sets, and `keys_of` returns each set's distinct blocking keys. An edge requires a
    Jaccard similarity of at least `percent`. Empty sets never match. Rows with a null id are excluded from matching
    and get a null `class_id`. Rows that share an id count as one document, with the edges of all its texts.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must lie between 1 and 100")

    def extract_features(texts: pa.Array) -> BatchColumns:
        sets = sets_of(texts)
        return (
            sets.sizes,
            hash_sets(sets),
            build_parity_bitmaps(sets),
            keys_of(sets).to_lists(),
        )

    docs = docs.select(col("doc_id").cast("long"), "text")
    features = with_text_columns(
        docs,
        extract_features,
        "set_size long, digest binary, bitmap binary, keys array<long>",
    )
    features = scratch_table(features.drop("text"), "sets")
    eligible_docs = features.where("set_size > 0 AND doc_id IS NOT NULL")
    representatives = scratch_table(
        first_per_key(eligible_docs, ["digest"], ["doc_id"]).drop("digest"),
        "distinct-sets",
    )

    members = scratch_table(_build_star_members(representatives), "members")
    texts = lookup(docs, members, ["doc_id"], "semi").distinct()
    verify_pairs = partial(
        _verify_candidate_pairs,
        texts=scratch_table(texts, "candidates"),
        sets_of=sets_of,
        percent=percent,
    )
    edges = (
        _link_exact_duplicates(eligible_docs)
        .union(verify_pairs(_build_star_edges(members)))
        .toDF("node", "root")
    )
    roots = _resolve_roots(edges.groupBy("node").agg(F.min("root").alias("root")))

    search_limit = _FIRST_REACH
    while True:
        entries = _find_multi_cluster_stars(members, roots).join(
            representatives.drop("keys"), "doc_id"
        )
        candidates = scratch_table(
            _generate_candidate_pairs(entries, percent, search_limit), "proposals"
        )
        edges = verify_pairs(candidates.drop("key").dropna().distinct())
        if not edges.isEmpty():
            roots = _resolve_roots(
                roots.union(
                    connected_components(edges.select("one_root", "other_root"))
                )
            )
        pending_stars = _filter_unmerged(candidates.dropna(subset="key"), roots)
        if pending_stars.isEmpty():
            break
        members = lookup(members, pending_stars, ["key"], "semi")
        search_limit = search_limit * _SEARCH_GROWTH_FACTOR

    clustered = lookup(
        features.select("doc_id", "set_size"), roots.toDF("doc_id", "root"), ["doc_id"]
    )
    return clustered.select(
        "doc_id", "set_size", coalesce("root", "doc_id").alias("class_id")
    )


def _resolve_roots(parents: DataFrame) -> DataFrame:
    """Map each `node` of a parent-pointer forest to its `root` by pointer jumping. Each pass halves the depth."""
    roots = scratch_table(parents, "roots")
    while True:
        updates = Observation()
        joined = lookup(roots, roots.toDF("root", "higher"), ["root"]).observe(
            updates, count("higher").alias("nodes")
        )
        roots = scratch_table(
            joined.select("node", coalesce("higher", "root").alias("root")), "roots"
        )
        if not updates.get["nodes"]:
            return roots


def _filter_unmerged(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the rows whose `one_root` and `other_root` clusters have not been merged."""
    roots_dim = Dimension.of(roots)
    sides = ("one_root", "other_root")
    resolved = lookup_dimensions(
        df,
        {
            side: roots_dim.select(**{side: "node", f"new_{side}": "root"})
            for side in sides
        },
    )
    left_root, right_root = (coalesce(f"new_{side}", side) for side in sides)
    return resolved.where(left_root != right_root)


def _link_exact_duplicates(eligible_docs: DataFrame) -> DataFrame:
    """Return an edge from each duplicate document to the smallest id with an identical set."""
    groups = eligible_docs.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    duplicate_groups = groups.where("first < last").drop("last")
    duplicates = lookup(
        eligible_docs.select("digest", "doc_id"), duplicate_groups, ["digest"], "inner"
    )
    return duplicates.where("doc_id != first").select("doc_id", "first")


def _build_star_members(representatives: DataFrame) -> DataFrame:
    """Return each (`hub`, `doc_id`) with the `count` of the hub's buckets containing it and the hub's hash as `key`."""
    entries = representatives.select(explode("keys").alias("key"), "doc_id")
    buckets = entries.groupBy("key").agg(
        count("*").alias("members"), F.min("doc_id").alias("hub")
    )
    cooccurrences = (
        join_bucket_entries(buckets.where("members > 1"), entries, "doc_id")
        .groupBy("hub", "doc_id")
        .count()
    )
    return cooccurrences.withColumn("key", xxhash64("hub"))


def _build_star_edges(members: DataFrame) -> DataFrame:
    """Pair each document with the hubs it shares the most buckets with."""
    top_hubs = top_per_key(
        members.where("doc_id != hub"),
        ["doc_id"],
        [desc("count"), "hub"],
        _MAX_HUBS_PER_DOCUMENT,
        "rank",
    )
    return top_hubs.select(col("doc_id").alias("one"), col("hub").alias("other"))


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, sets_of: SetExtractor, percent: int
) -> DataFrame:
    """Keep the (`one`, `other`) pairs whose full sets are similar. The join on `other` is salted to handle skew."""

    def filter_similar(batch: pa.RecordBatch) -> Iterator[BatchColumns]:
        for row_slice in slice_by_bytes(batch["one_text"], batch["other_text"]):
            chunk = batch[row_slice]
            encoded_texts = pa.concat_arrays(
                [chunk["one_text"], chunk["other_text"]]
            ).dictionary_encode()
            sets, index_pairs = (
                sets_of(encoded_texts.dictionary),
                encoded_texts.indices.to_numpy().reshape(2, -1).T,
            )
            yield chunk.filter(
                [are_similar(sets[a], sets[b], percent) for a, b in index_pairs]
            ).columns[:-2]

    pairs = scratch_table(pairs, "pairs")
    texts = texts.dropna()
    salting = Lanes.measure(pairs, ["other"])
    with_left_text = salting.spread(pairs, ["one"]).join(
        texts.toDF("one", "one_text").hint("merge"), "one"
    )
    text_pairs = with_left_text.join(
        salting.replicate(texts.toDF("other", "other_text")).hint("merge"),
        ["other", SALT],
    )
    text_pairs = text_pairs.select(*pairs.columns, "one_text", "other_text")
    return scratch_table(
        map_batches(text_pairs, filter_similar, pairs.schema.toDDL()), "links"
    )


def _find_multi_cluster_stars(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members of multi-cluster stars, with their `root` and the root of the star's `largest` cluster."""
    clustered = lookup(
        members.select("key", "doc_id"), roots.toDF("doc_id", "root"), ["doc_id"]
    )
    clustered = clustered.withColumn("root", coalesce("root", "doc_id"))
    cluster_sizes = clustered.groupBy("key", "root").count()
    stars = cluster_sizes.groupBy("key").agg(
        F.sum("count").alias("members"),
        (F.sum("count") - F.max("count")).alias("seekers"),
        max_by("root", "count").alias("largest"),
    )
    return join_bucket_entries(stars.where("seekers > 0"), clustered, "doc_id")


class _Member(NamedTuple):
    set_size: int
    doc_id: int
    root: int
    bitmap: Bitmap


def _generate_candidate_pairs(
    entries: DataFrame, percent: int, search_limit: int
) -> DataFrame:
    """Return candidate pairs (`one`, `other`) to verify, with their cluster roots `one_root` and `other_root`.

    A row with a `key` instead of a pair marks `one_root` as having untried candidates in that star. They can be skipped
    if it merges with `other_root`, the star's largest cluster, as any member left outside runs its own full search.
    """

    def generate_pairs(batch: pa.RecordBatch) -> Iterator[BatchColumns]:
        rows = set()
        largest_roots = pc.list_element(batch["seekers"], 0).field("largest").tolist()
        blocks = _blocks(batch["seekers"]), _blocks(batch["members"])
        block_rows = zip(
            batch["key"].tolist(), batch["is_whole"].tolist(), largest_roots, *blocks
        )
        for key, is_exhaustive, largest_root, probes, members in block_rows:
            members.sort(key=_set_size)
            for probe in probes:
                candidates = _find_candidate_matches(probe, members, percent)
                rows.update(
                    (None, probe.doc_id, other.doc_id, probe.root, other.root)
                    for other in candidates[:search_limit]
                )
                if len(candidates) > search_limit or not is_exhaustive:
                    rows.add((key, None, None, probe.root, largest_root))
        if rows:
            yield [list(column) for column in zip(*rows)]

    is_probe = col("root") != col("largest")
    blocks = build_comparison_blocks(
        entries,
        struct(*_Member._fields, "largest"),
        is_probe,
        "doc_id",
        _BLOCK_SIZE,
        search_limit,
    )
    return map_batches(
        blocks,
        generate_pairs,
        "key long, one long, other long, one_root long, other_root long",
    )


def _blocks(column: pa.ListArray) -> Iterator[list[_Member]]:
    *fields, bitmaps = (
        column.flatten().field(name).tolist() for name in _Member._fields
    )
    members = map(_Member, *fields, map(Bitmap, bitmaps))
    return (
        [next(members) for _ in range(size)] for size in column.value_lengths().tolist()
    )


def _find_candidate_matches(
    probe: _Member, members: list[_Member], percent: int
) -> list[_Member]:
    """Return other clusters' members that pass the size and bitmap filters, best first. Input must be size-sorted."""
    size, _, root, bitmap = probe
    start = bisect_left(members, -(-size * percent // 100), key=_set_size)
    end = bisect_right(members, size * 100 // percent, key=_set_size)
    candidates = []
    for other in members[start:end]:
        if other.root != root:
            min_difference = bitmap.least_difference(other.bitmap)
            total_size = size + other.set_size
            if min_difference * (100 + percent) <= total_size * (100 - percent):
                candidates.append((min_difference / total_size, other.doc_id, other))
    return [other for *_, other in sorted(candidates, key=itemgetter(0, 1))]


def _set_size(member: _Member) -> int:
    return member.set_size
