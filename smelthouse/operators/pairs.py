"""Pair generation for jobs whose output is inherently pairwise. Callers should filter out ineligible rows first."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    least,
    left,
    levenshtein,
    lit,
    pmod,
    right,
    sequence,
    substr,
    transform,
    when,
    xxhash64,
)

from smelthouse.operators.joins import lookup
from smelthouse.storage.scratch import checkpoint

# Single-character deletions are quadratic in string length. From this length on, segments are deleted instead.
_LONG_TEXT_THRESHOLD = 256
_NUM_SEGMENTS = 64


def tiled_pairs(
    rows: DataFrame, group: Sequence[str], item: str, block_size: int = 128
) -> DataFrame:
    """Return the `group` columns, `first` and `second` for every pair of items in a group with `first` < `second`.

    Items must be distinct within their group, and no column may be null. Large groups are hash-partitioned into
    blocks of about `block_size` items, and each pair of blocks forms a tile: one row with two arrays.
    This avoids a self-join, never loads a whole large group into one task, and distributes its work
    across the cluster. `rows` is scanned twice.
    """
    block_counts = rows.groupBy(*group).agg(
        ceil(count("*") / block_size).alias("_blocks")
    )
    num_blocks = coalesce("_blocks", lit(1))
    replicated = lookup(rows, block_counts.where("_blocks > 1"), group).select(
        *group,
        item,
        pmod(xxhash64(item), num_blocks).alias("_own"),
        explode(sequence(lit(0), num_blocks - 1)).alias("_other"),
    )
    low = least("_own", "_other")
    high = greatest("_own", "_other")
    tiles = replicated.groupBy(*group, low.alias("_low"), high.alias("_high")).agg(
        collect_list(when(col("_own") == low, col(item))).alias("_ones"),
        collect_list(when(col("_own") == high, col(item))).alias("_twos"),
    )
    pairs = tiles.withColumn("_one", explode("_ones")).withColumn(
        "_two", explode("_twos")
    )
    return pairs.where("_low < _high OR _one < _two").select(
        *group,
        least("_one", "_two").alias("first"),
        greatest("_one", "_two").alias("second"),
    )


def find_single_edit_pairs(
    rows: DataFrame, blocking_keys: Sequence[str], text_col: str, id_col: str
) -> DataFrame:
    """Return id pairs `first` < `second` for rows with equal `blocking_keys` and an edit distance of exactly 1.

    Strings must be distinct within their block. Symmetric deletion avoids comparing all pairs: two strings are
    one edit apart only if deleting at most one character from each makes them equal, so each row is indexed
    by its deletion variants, and only rows that share a variant are compared. There are no false negatives.
    """
    length = F.length(text_col)
    empty_array = array().cast("array<bigint>")
    character_hashes = _character_deletion_hashes(blocking_keys, text_col)
    segment_hashes = concat(
        *(
            _segment_deletion_hashes(blocking_keys, text_col, n)
            for n in (length, length - 1)
        )
    )
    deletions = array_union(
        when(length <= _LONG_TEXT_THRESHOLD, character_hashes).otherwise(empty_array),
        when(length >= _LONG_TEXT_THRESHOLD, segment_hashes).otherwise(empty_array),
    )
    index = rows.select(id_col, explode(deletions).alias("deletion"))
    shared = checkpoint(
        lookup(
            index,
            index.groupBy("deletion").count().where("count > 1"),
            ["deletion"],
            "semi",
        )
    )

    candidates = (
        tiled_pairs(shared, ["deletion"], id_col).select("first", "second").distinct()
    )
    for side in ("first", "second"):
        candidates = lookup(
            candidates, rows.select(id_col, text_col).toDF(side, f"{side}_text"), [side]
        )
    return candidates.where(levenshtein("first_text", "second_text", 1) == 1).select(
        "first", "second"
    )


def _character_deletion_hashes(blocking_keys: Sequence[str], text_col: str) -> Column:
    """Return hashes of every single-character deletion variant and of the full string."""

    def hash_variant(position: Column) -> Column:
        return xxhash64(
            *blocking_keys,
            concat(left(text_col, position), substr(text_col, position + 2)),
        )

    return transform(sequence(lit(0), F.length(text_col)), hash_variant)


def _segment_deletion_hashes(
    blocking_keys: Sequence[str], text_col: str, min_len: Column
) -> Column:
    """Hash the prefix and suffix around each segment, for a pair whose shorter string has length `min_len`.

    The suffix is measured from the end, so it is the same in both strings for the segment that contains the edit.
    """
    width = ceil(min_len / _NUM_SEGMENTS).cast("int")

    def hash_variant(start: Column) -> Column:
        return xxhash64(
            *blocking_keys,
            min_len,
            left(text_col, start),
            right(text_col, min_len - start - width),
        )

    return transform(sequence(lit(0), min_len, width), hash_variant)
