"""A compact encoding of a mapping from sorted integer ids to sequence numbers, so far more of it fits in a broadcast.

Ids with the same high bits form a block, stored as one row: its first sequence number and its ids' sorted low bits.
An id's number is derived from its position in that array. This takes one to eight bytes per id, depending on sparsity.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    collect_set,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    nullif,
    shiftright,
    sort_array,
    try_add,
    when,
)

from smelthouse.storage.scratch import checkpoint

_LOW_BITS = range(7, 64, 4)
_INTEGERS_BY_BYTES = {1: "tinyint", 2: "smallint", 4: "int", 8: "bigint"}
_BYTES_PER_BLOCK = 80

# Looking up a row takes a linear scan of one block.
_MAX_BLOCK_SIZE = 2048


@dataclass(frozen=True)
class Numbering:
    """A mapping from column `key` to column `number`, packed into `blocks` of ids that differ only in `low_bits`."""

    blocks: DataFrame
    key: str
    number: str
    low_bits: int

    @classmethod
    def pack(cls, df: DataFrame, key: str, room: int) -> "Numbering | None":
        """Eagerly pack a table of ids and sequence numbers into at most `room` bytes. Scans `df` up to four times.

        The result is validated against every row. Return None if the table does not fit or cannot be encoded:
        it has extra columns, duplicate ids, or numbers that are not consecutive in id order within a block.
        """
        if room <= 0 or [dtype for _, dtype in df.dtypes] != ["bigint", "bigint"]:
            return None
        (number_col,) = set(df.columns) - {key}
        non_null = df.dropna(subset=key)
        low_bits = _choose_low_bits(non_null, key, room)
        if low_bits is None:
            return None
        members = sort_array(collect_set(_low_part(key, low_bits)))
        first = when(F.size(members) == count("*"), F.min(number_col))
        blocks = (
            non_null.groupBy(shiftright(key, low_bits))
            .agg(first, members)
            .toDF("_block", "_first", "_members")
        )
        packed = cls(checkpoint(blocks), key, number_col, low_bits)
        unpacked = packed.add_to(non_null.withColumnRenamed(number_col, "_stated"))
        is_match = (col(number_col) == col("_stated")).eqNullSafe(True)
        return None if unpacked.where(~is_match).count() else packed

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add the `number` column to `df`. Equivalent to a left join to the original table, without a shuffle."""
        joined = df.join(
            broadcast(self.blocks),
            shiftright(self.key, self.low_bits) == col("_block"),
            "left",
        )
        position = nullif(
            array_position("_members", _low_part(self.key, self.low_bits)), lit(0)
        )
        return joined.select(
            *df.columns, try_add("_first", position - 1).alias(self.number)
        )


def _choose_low_bits(df: DataFrame, key: str, room: int) -> int | None:
    """Return the fewest low bits whose blocks fit in `room` bytes. HLL estimates are confirmed by an exact count."""
    sketches = (
        hll_sketch_estimate(hll_sketch_agg(shiftright(key, bits))) for bits in _LOW_BITS
    )
    id_count, *estimates = df.agg(count("*"), *sketches).first()

    def fits_budget(low_bits: int, block_count: int) -> bool:
        return block_count * _BYTES_PER_BLOCK + id_count * _bytes_for(low_bits) <= room

    for low_bits, estimate in zip(_LOW_BITS, estimates):
        if id_count and fits_budget(low_bits, estimate):
            block_sizes = df.groupBy(shiftright(key, low_bits)).count()
            block_count, largest_block_size = block_sizes.agg(
                count("*"), F.max("count")
            ).first()
            if largest_block_size > _MAX_BLOCK_SIZE:
                break
            if fits_budget(low_bits, block_count):
                return low_bits
    return None


def _low_part(key: str, low_bits: int) -> Column:
    return (
        col(key)
        .bitwiseAND((1 << low_bits) - 1)
        .cast(_INTEGERS_BY_BYTES[_bytes_for(low_bits)])
    )


def _bytes_for(low_bits: int) -> int:
    return min(size for size in _INTEGERS_BY_BYTES if low_bits < 8 * size)
