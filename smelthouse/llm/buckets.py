"""Skew-tolerant operations on buckets of rows that share a 64-bit `key`, using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from smelthouse.operators.lanes import Lanes
from smelthouse.storage.scratch import scratch_table


def join_bucket_entries(
    buckets: DataFrame, entries: DataFrame, id_col: str
) -> DataFrame:
    """Inner join `entries` to `buckets` on `key`, salting skewed keys.

    `buckets` has one row per key, with its entry count in `members`. The entries of a large bucket are spread
    across several tasks by a hash of `id_col`.
    """
    buckets = scratch_table(buckets, "buckets")
    num_salts = Lanes.measure(buckets, ["key"], weight="members").count
    # Keys are hashes, so the salt can be XORed into the key. This keeps the many shuffled rows narrow.
    salted = entries.withColumn(
        "key", col("key").bitwiseXOR(pmod(xxhash64(id_col), num_salts))
    )
    replicated = buckets.withColumn("lane", explode(sequence(lit(0), num_salts - 1)))
    replicated = replicated.withColumn("lane", col("key").bitwiseXOR(col("lane")))
    return (
        salted.withColumnRenamed("key", "lane")
        .join(replicated.hint("shuffle_hash"), "lane")
        .drop("lane")
    )


def build_comparison_blocks(
    entries: DataFrame,
    entry: Column,
    is_query: Column,
    id_col: str,
    block_size: int,
    max_probes: int,
) -> DataFrame:
    """Pair each bucket's query entries with its members, in blocks of bounded size instead of one row per pair.

    `entries` has `key`, the bucket size in `members`, and in `seekers` an upper bound on the number of entries in the
    bucket that satisfy `is_query`. Queries and members are hashed into blocks of about `block_size`, and each query
    block is paired with up to `max_probes` member blocks. The result has `key`, the two blocks as arrays of `entry` in
    `seekers` and `members`, and `is_whole`, which is true if `max_probes` covered every member of the bucket.
    """
    num_member_blocks, num_query_blocks = (
        ceil(col(count_col) / block_size) for count_col in ("members", "seekers")
    )
    query_block, member_block = (
        pmod(xxhash64(id_col), num_blocks)
        for num_blocks in (num_query_blocks, num_member_blocks)
    )
    probe_offsets = sequence(lit(0), least(num_member_blocks, lit(max_probes)) - 1)

    def make_tile(row: Column, column: Column, is_query_side: bool) -> Column:
        return struct(
            row.alias("row"),
            column.alias("column"),
            lit(is_query_side).alias("is_seeker"),
        )

    query_tiles = transform(
        probe_offsets,
        lambda offset: make_tile(
            query_block, pmod(query_block + offset, num_member_blocks), True
        ),
    )
    member_tiles = transform(
        probe_offsets,
        lambda offset: make_tile(
            pmod(member_block - offset, num_member_blocks), member_block, False
        ),
    )
    member_tiles = F.filter(member_tiles, lambda tile: tile.row < num_query_blocks)
    tiled_entries = entries.select(
        "*",
        inline(
            when(is_query, concat(query_tiles, member_tiles)).otherwise(member_tiles)
        ),
    )
    blocks = tiled_entries.groupBy(
        "key", "row", "column", (num_member_blocks <= max_probes).alias("is_whole")
    ).agg(
        collect_list(when(col("is_seeker"), entry)).alias("seekers"),
        collect_list(when(~col("is_seeker"), entry)).alias("members"),
    )
    return blocks.where(size("seekers") > 0).drop("row", "column")
