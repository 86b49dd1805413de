"""Adaptive salting: hot keys are split into salt buckets based on their row counts, and other keys are not split."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    xxhash64,
)

from smelthouse.functions.constants import typed_literal
from smelthouse.session import shuffle_partitions

SALT = "_lane"

# Keys are counted per hash slot, so the histogram size is bounded regardless of key cardinality.
_MIN_SLOTS = 1024
_MAX_SLOTS = 65_536
_MIN_ROWS_PER_SALT = 1000


@dataclass(frozen=True)
class Lanes:
    """A salting plan. `count` is an expression that looks up the number of salts for a row's key in `by_slot`."""

    count: Column
    row_count: int
    by_slot: Sequence[int]

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], weight: str | None = None
    ) -> "Lanes":
        """Compute the salt counts in one pass over the key columns. Null is treated as a regular key.

        There are about two slots per shuffle partition, and a salt bucket holds at most twice the rows of an average
        slot. Unskewed slots therefore get one bucket, and at most half as many buckets are added as there are slots.
        For pre-aggregated input, `weight` names the column that holds the row count of each key.
        """
        return cls.measure_each(df, [keys], weight)[0]

    @classmethod
    def measure_each(
        cls, df: DataFrame, key_sets: Sequence[Sequence[str]], weight: str | None = None
    ) -> list["Lanes"]:
        """Like `measure`, for several sets of join keys in one pass over `df`."""
        if not key_sets:
            return []
        slot_count = min(
            max(2 * shuffle_partitions(df.sparkSession), _MIN_SLOTS), _MAX_SLOTS
        )
        slots = [
            pmod(xxhash64(*keys), lit(slot_count)).cast("int") for keys in key_sets
        ]
        slotted = df.select(
            posexplode(array(*slots)), col(weight) if weight else lit(1)
        )
        histogram = (
            slotted.toDF("join", "slot", "rows")
            .groupBy("join", "slot")
            .sum("rows")
            .collect()
        )

        def build_salting(join_index: int) -> "Lanes":
            sizes = {
                slot: size for index, slot, size in histogram if index == join_index
            }
            row_count = sum(sizes.values())
            rows_per_salt = max(2 * row_count / slot_count, _MIN_ROWS_PER_SALT)
            salt_counts = [
                math.ceil(sizes.get(slot, 1) / rows_per_salt)
                for slot in range(slot_count)
            ]
            return cls(
                get(typed_literal(salt_counts, "array<bigint>"), slots[join_index]),
                row_count,
                salt_counts,
            )

        return [build_salting(join_index) for join_index in range(len(slots))]

    def count_in_sql(self, *keys: str) -> str:
        """Return `count` as a SQL expression. The `keys` expressions must have the same types as the measured keys."""
        skewed_slots = ", ".join(
            f"{slot}, {num_salts}"
            for slot, num_salts in enumerate(self.by_slot)
            if num_salts > 1
        )
        slot = f"int(pmod(xxhash64({', '.join(keys)}), {len(self.by_slot)}))"
        return (
            f"coalesce(try_element_at(map({skewed_slots}), {slot}), 1)"
            if skewed_slots
            else "1"
        )

    def spread(self, df: DataFrame, hash_cols: Sequence[str] = ()) -> DataFrame:
        """Assign each row one of its key's `SALT` values.

        The salt is derived from the row's source partition id and `hash_cols`. Unlike a hash of the row alone,
        this spreads identical rows; unlike a random salt, it stays the same when a lost task
        is retried.
        """
        return df.withColumn(
            SALT, pmod(xxhash64(spark_partition_id(), *hash_cols), self.count)
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row for every `SALT` value of its key. Key types must match those of the measured keys."""
        return df.withColumn(SALT, explode(sequence(lit(0), self.count - 1)))
