"""Approximate nearest neighbour search by cosine similarity, using a k-means tree calibrated to a target recall.

The tree is fitted on a bounded sample and broadcast, and each vector is assigned to a leaf. Leaves are packed into
shards of bounded size. Each query is routed to the shards that hold its closest leaves and searches only those leaves.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    lit,
    max_by,
    pmod,
    sequence,
    xxhash64,
)

from smelthouse.functions.constants import typed_literal
from smelthouse.llm.arrays import Lists, sizes_to_offsets
from smelthouse.llm.batches import BatchColumns, map_batches
from smelthouse.llm.kmeans_tree import KMeansTree
from smelthouse.llm.training import bounded_sample
from smelthouse.operators.frames import create_small_dataframe
from smelthouse.operators.joins import lookup
from smelthouse.operators.ranking import top_per_key
from smelthouse.storage.scratch import scratch_table

NEIGHBOUR_COLUMNS = {
    "query_id": "bigint",
    "rank": "int",
    "vec_id": "bigint",
    "score": "double",
    "leaf_visits": "int",
    "measured_recall": "double",
}

_MATCH_SCHEMA = "query_id long, vec_id long, score double, leaf int"
_MIN_SAMPLES_PER_LEAF = 4
_MAX_SCORES_PER_BATCH = 2**21

# Rounding error in a matrix product varies by row, so candidates within this tolerance of the top k are also rescored.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class VectorIndex:
    """A broadcast k-means tree and the vectors assigned to its leaves.

    `rows` has the columns `vec_id`, `embedding` and `leaf`. `leaf_sizes` holds the row count per leaf, and is empty
    if there are no rows.
    """

    tree: Broadcast | None
    rows: DataFrame
    leaf_sizes: np.ndarray
    dimensions: int


def build_index(
    vectors: DataFrame, leaf_rows: int = 64, sample_values: int = 2**23
) -> VectorIndex:
    """Build an index over the valid rows of `vectors`, which must have `vec_id` and `embedding` columns.

    The tree is fitted on a sample of about `sample_values / dimensions` rows. It targets `leaf_rows` rows per leaf,
    but leaves are larger if the sample is too small. A row is excluded if its id or vector is null, or if the vector
    is all zeros, contains a null or non-finite component, or does not have the most common length.
    """
    valid_df = _filter_valid_vectors(vectors)
    length_counts = valid_df.groupBy(F.size("embedding").alias("length")).count()
    most_common = length_counts.orderBy(desc("count"), "length").first()
    if most_common is None:
        return VectorIndex(
            None, valid_df.withColumn("leaf", lit(0)), np.zeros(0, np.int64), 0
        )
    dimensions, row_count = most_common
    valid_df = valid_df.where(F.size("embedding") == dimensions)

    _, sample = _collect_sample(
        valid_df, row_count, max(sample_values // dimensions, 1)
    )
    leaf_size = max(
        leaf_rows * len(sample) / row_count, min(leaf_rows, _MIN_SAMPLES_PER_LEAF)
    )
    tree = vectors.sparkSession.sparkContext.broadcast(
        KMeansTree.fit(_l2_normalize(sample), leaf_size)
    )

    def assign_leaves(batch: pa.RecordBatch) -> Iterator[BatchColumns]:
        yield *batch.columns, tree.value.leaves_of(
            _l2_normalize(_to_scaled_matrix(batch["embedding"]))
        )

    schema = f"vec_id long, embedding {dict(valid_df.dtypes)['embedding']}, leaf int"
    rows = scratch_table(map_batches(valid_df, assign_leaves, schema), "vector-index")
    leaves, counts = (
        column.to_numpy() for column in rows.groupBy("leaf").count().toArrow().columns
    )
    return VectorIndex(
        tree,
        rows,
        np.bincount(leaves, counts, tree.value.leaf_count).astype(np.int64),
        dimensions,
    )


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.95,
    calibration_queries: int = 500,
    shard_rows: int = 4096,
) -> DataFrame:
    """Return the approximate `k` nearest neighbours of each query, with the schema in `NEIGHBOUR_COLUMNS`.

    `score` is the double-precision cosine similarity of the original vectors, with ties broken by ascending `vec_id`.
    A query never matches its own id, and matches all other rows if there are fewer than `k`. Queries that
    `build_index` would exclude return no rows. Matches are deduplicated by id, keeping the highest score. Other
    input columns are ignored.

    The search is calibrated by first running up to `calibration_queries` queries by brute force over all rows, then
    increasing the number of leaf visits until they reach the target `recall`. `leaf_visits` and `measured_recall`
    report the chosen number and the recall it achieved.
    """
    queries = _filter_valid_vectors(queries).where(
        F.size("embedding") == index.dimensions
    )
    query_count = queries.count()
    if not query_count:
        return create_small_dataframe(queries.sparkSession, [], NEIGHBOUR_COLUMNS)
    # Only the k + 1 smallest ids of identical vectors can appear in a result. Capping avoids skew from large groups.
    candidates = _cap_duplicate_vectors(index.rows, k + 1)

    sample = _collect_sample(queries, query_count, calibration_queries)
    visits, measured_recall = _calibrate_leaf_visits(
        index.tree.value, candidates, *sample, k, recall
    )
    top_k = _select_top_k(_search(index, candidates, queries, k, visits, shard_rows), k)
    return top_k.withColumns(
        {"leaf_visits": lit(visits), "measured_recall": lit(measured_recall)}
    ).select(*NEIGHBOUR_COLUMNS)


def _cap_duplicate_vectors(df: DataFrame, max_ids: int) -> DataFrame:
    """Keep at most the `max_ids` smallest ids for each distinct vector.

    Duplicates are counted by hash, so only vectors that exceed the cap are shuffled.
    """
    hashed = df.withColumn("digest", xxhash64("embedding"))
    hot_keys = (
        hashed.groupBy("digest").count().where(col("count") > max_ids).select("digest")
    )
    hot_keys = scratch_table(hot_keys, "crowded-vectors")
    over_cap, within_cap = (
        lookup(hashed, hot_keys, ["digest"], how).select(*df.columns)
        for how in ("semi", "anti")
    )
    capped = top_per_key(
        over_cap.distinct(), ["leaf", "embedding"], ["vec_id"], max_ids, "copy"
    ).select(*df.columns)
    return within_cap.union(scratch_table(capped, "first-copies"))


def _calibrate_leaf_visits(
    tree: KMeansTree,
    candidates: DataFrame,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
    recall: float,
) -> tuple[int, float]:
    """Return the minimum number of leaf visits that reaches `recall` on these queries, and the measured recall."""

    def search_brute_force(batch: pa.RecordBatch) -> Iterator[BatchColumns]:
        yield _IndexBlock(batch).nearest(ids, vectors, k)

    ground_truth = _select_top_k(
        map_batches(candidates, search_brute_force, _MATCH_SCHEMA), k
    ).toArrow()
    query_ids = ground_truth["query_id"].to_numpy()
    leaves = ground_truth["leaf"].to_numpy()
    visits_needed = []
    for query_id, query in zip(ids, _l2_normalize(vectors)):
        unvisited = leaves[query_ids == query_id].tolist()
        for visit, leaf in enumerate(tree.best_bins(query), 1):
            if not unvisited:
                break
            if leaf in unvisited:
                visits_needed += [visit] * unvisited.count(leaf)
                unvisited = [
                    other_leaf for other_leaf in unvisited if other_leaf != leaf
                ]
    if not visits_needed:
        return 1, 1.0
    recalls = np.cumsum(np.bincount(visits_needed)) / len(visits_needed)
    visits = max(int(np.searchsorted(recalls, min(recall, 1))), 1)
    return visits, float(recalls[visits])


def _search(
    index: VectorIndex,
    candidates: DataFrame,
    queries: DataFrame,
    k: int,
    visits: int,
    shard_rows: int,
) -> DataFrame:
    """Search the leaves selected for each query, returning at most `k` matches per query and shard."""
    tree, leaf_sizes = index.tree, index.leaf_sizes
    # Leaves occupy consecutive offset ranges, split into shards. Each row hashes to an offset in its leaf's range.
    offsets = sizes_to_offsets(leaf_sizes)
    first_shard = offsets[:-1] // shard_rows
    last_shard = (offsets[1:] - 1) // shard_rows

    def route_queries(batch: pa.RecordBatch) -> Iterator[BatchColumns]:
        for row_idx, query in enumerate(
            _l2_normalize(_to_scaled_matrix(batch["embedding"]))
        ):
            shard_leaves: dict[int, list[int]] = {}
            for leaf in _select_leaves_to_visit(
                tree.value, leaf_sizes, query, visits, k
            ):
                for shard in range(first_shard[leaf], last_shard[leaf] + 1):
                    shard_leaves.setdefault(shard, []).append(leaf)
            yield *batch.take([row_idx] * len(shard_leaves)).columns, list(
                shard_leaves
            ), list(shard_leaves.values())

    def search_shard(query_rows: pa.Table, index_rows: pa.Table) -> pa.Table:
        ids = query_rows["vec_id"].to_numpy()
        vectors = _to_scaled_matrix(query_rows["embedding"].combine_chunks())
        matches = _IndexBlock(index_rows).nearest(
            ids, vectors, k, Lists.from_arrow(query_rows["leaves"].combine_chunks())
        )
        return pa.table(dict(zip(("query_id", "vec_id", "score", "leaf"), matches)))

    schema = f"vec_id long, embedding {dict(queries.dtypes)['embedding']}, shard long, leaves array<int>"
    probes = scratch_table(map_batches(queries, route_queries, schema), "probes")
    # Salt hot shards to avoid skew: replicate the shard and split its queries across the replicas.
    replica_counts = probes.groupBy("shard").agg(
        ceil(count("*") / shard_rows).alias("copies")
    )
    query_df = probes.join(replica_counts, "shard").withColumn(
        "copy", pmod(xxhash64("vec_id"), "copies")
    )

    start, size = (
        get(typed_literal(values.tolist(), "array<long>"), "leaf")
        for values in (offsets, leaf_sizes)
    )
    index_df = candidates.withColumn(
        "shard", floor((start + pmod(xxhash64("vec_id"), size)) / shard_rows)
    )
    index_df = index_df.join(replica_counts, "shard").withColumn(
        "copy", explode(sequence(lit(0), col("copies") - 1))
    )
    query_df, index_df = (
        df.toDF(*df.columns).groupBy("shard", "copy") for df in (query_df, index_df)
    )
    return query_df.cogroup(index_df).applyInArrow(search_shard, _MATCH_SCHEMA)


def _select_leaves_to_visit(
    tree: KMeansTree, leaf_sizes: np.ndarray, query: np.ndarray, visits: int, k: int
) -> list[int]:
    """Select the query's first `visits` leaves, plus more if needed for `k` results. Empty leaves are dropped."""
    bins = tree.best_bins(query)
    leaves = list(islice(bins, visits))
    while leaf_sizes[leaves].sum() <= k and (leaf := next(bins, None)) is not None:
        leaves.append(leaf)
    return [leaf for leaf in leaves if leaf_sizes[leaf]]


class _IndexBlock:
    """An in-memory block of index rows, sorted by leaf."""

    def __init__(self, rows: pa.Table | pa.RecordBatch):
        rows = pa.table(rows).sort_by("leaf")
        self._ids = rows["vec_id"].to_numpy()
        self._leaves = rows["leaf"].to_numpy()
        self._vectors = _to_scaled_matrix(rows["embedding"].combine_chunks())
        self._units = _l2_normalize(self._vectors)
        self._repeated_ids = len(self._ids) - len(np.unique(self._ids))

    def nearest(
        self, ids: np.ndarray, vectors: np.ndarray, k: int, leaves: Lists | None = None
    ) -> list[np.ndarray]:
        """Return each query's top `k` matches as `_MATCH_SCHEMA` columns, searching only its `leaves` if given."""
        matches = [[ids[:0], self._ids[:0], np.zeros(0), self._leaves[:0]]]
        batch_size = max(_MAX_SCORES_PER_BATCH // max(len(self._ids), 1), 1)
        for start in range(0, len(ids) if len(self._ids) else 0, batch_size):
            indices = np.arange(start, min(start + batch_size, len(ids)))
            cosines = self._cosines(
                _l2_normalize(vectors[indices]),
                None if leaves is None else leaves.take(indices),
            )
            cosines[ids[indices, None] == self._ids] = -np.inf
            matches.append(self._rescored(ids[indices], vectors[indices], cosines, k))
        return [np.concatenate(column) for column in zip(*matches)]

    def _cosines(self, unit_vectors: np.ndarray, leaves: Lists | None) -> np.ndarray:
        if leaves is None:
            return unit_vectors @ self._units.T
        cosines = np.full((len(unit_vectors), len(self._ids)), -np.inf)
        order = np.argsort(leaves.values, kind="stable")
        unique_leaves, group_starts = np.unique(leaves.values[order], return_index=True)
        for leaf, query_idx in zip(
            unique_leaves, np.split(leaves.owners[order], group_starts[1:])
        ):
            leaf_slice = slice(*np.searchsorted(self._leaves, [leaf, leaf + 1]))
            cosines[query_idx, leaf_slice] = (
                unit_vectors[query_idx] @ self._units[leaf_slice].T
            )
        return cosines

    def _rescored(
        self, ids: np.ndarray, vectors: np.ndarray, cosines: np.ndarray, k: int
    ) -> list[np.ndarray]:
        cutoff_idx = max(len(self._ids) - k - self._repeated_ids, 0)
        thresholds = np.maximum(
            np.partition(cosines, cutoff_idx, axis=1)[:, cutoff_idx]
            - _ROUNDING_TOLERANCE,
            -2,
        )
        query_idx, row_idx = np.nonzero(cosines >= thresholds[:, None])
        left = vectors[query_idx]
        right = self._vectors[row_idx]
        scores = (left * right).sum(axis=1) / (
            np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
        )
        order = np.lexsort((self._ids[row_idx], -scores, query_idx))
        if self._repeated_ids:
            _, unique_idx = np.unique(
                np.stack([query_idx, self._ids[row_idx]])[:, order],
                axis=1,
                return_index=True,
            )
            order = order[np.sort(unique_idx)]
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
            < k
        ]
        return [
            ids[query_idx[top_k]],
            self._ids[row_idx[top_k]],
            scores[top_k],
            self._leaves[row_idx[top_k]],
        ]


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Deduplicate each query's matches by `vec_id`, keeping the highest score, and return its top `k`."""
    grouped = matches.groupBy("query_id", "vec_id")
    deduplicated = grouped.agg(
        F.max("score").alias("score"), max_by("leaf", "score").alias("leaf")
    )
    return top_per_key(deduplicated, ["query_id"], [desc("score"), "vec_id"], k, "rank")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_float = dict(vectors.select("embedding").dtypes)["embedding"] == "array<float>"
    embedding = col("embedding").cast("array<float>" if is_float else "array<double>")
    df = vectors.select(col("vec_id").cast("long"), embedding)
    # Spark orders NaN above infinity, so the upper bound also rejects NaN.
    max_abs = greatest(array_max("embedding"), -array_min("embedding"))
    has_no_null = isnotnull(array_contains("embedding", float("nan")))
    return df.where(
        isnotnull("vec_id") & has_no_null & (max_abs > 0) & (max_abs < float("inf"))
    )


def _collect_sample(
    df: DataFrame, row_count: int, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the ids and vectors of up to `limit` sampled rows to the driver.

    Falls back to a single row if the sample is empty, which can happen when nearly all rows share an id.
    """
    sample = bounded_sample(df, limit, "vec_id", row_count=row_count).toArrow()
    sample = sample or df.orderBy(*df.columns).limit(1).toArrow()
    return sample["vec_id"].to_numpy(), _to_scaled_matrix(
        sample["embedding"].combine_chunks()
    )


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Convert embeddings to a float64 matrix with one row per vector.

    Each row is scaled by a power of two, which prevents overflow without changing cosine similarity.
    """
    vectors = (
        Lists.from_arrow(embeddings)
        .values.astype(np.float64)
        .reshape(len(embeddings), -1 if embeddings else 1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
