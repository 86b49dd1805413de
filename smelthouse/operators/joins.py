"""Skew-tolerant equi-joins and as-of joins against dimensions of any size."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_
from typing import Literal

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnotnull,
    isnull,
    last,
    octet_length,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from smelthouse.functions.amounts import total
from smelthouse.operators.frames import with_column_no_pushdown
from smelthouse.operators.lanes import SALT, Lanes
from smelthouse.operators.numbering import Numbering
from smelthouse.session import shuffle_partitions, run_concurrently
from smelthouse.storage.scratch import checkpoint, is_materialized

# Spark compares its broadcast threshold to compressed file sizes, whereas `lookup` measures uncompressed values.
_COMPRESSION_RATIO = 8
_MAX_BROADCAST_BYTES = 512 * 2**20
_MAX_HASH_PARTITION_BYTES = 64 * 2**20
_BYTES_PER_VALUE = 16
_VARIABLE_SIZE_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)

# Prefilter the dimension if it has this many times more rows than the input.
_FEW_ROWS_RATIO = 10

# Hot keys are detected from a sample with this many rows per dimension row that fits in a broadcast.
_SAMPLE_RATIO = 8

# A partial broadcast costs an extra scan of the input, so it must cover at least this fraction of the rows.
_MIN_BROADCAST_COVERAGE = 0.1


class DuplicateKeyError(ValueError):
    """Raised when a key that must be unique occurs in multiple rows."""


@dataclass(frozen=True)
class Dimension:
    """A materialized lookup table with size statistics. Create one to reuse the same rows across lookups."""

    rows: DataFrame
    row_count: int
    column_bytes: Mapping[str, int]

    @classmethod
    def of(cls, df: DataFrame) -> "Dimension":
        """Eagerly materialize `df` and collect size statistics. Already materialized data is only scanned."""
        observation = Observation()
        sizes = (_estimate_column_bytes(field).alias(field.name) for field in df.schema)
        observed = df.observe(observation, count("*").alias("_rows"), *sizes)
        if is_materialized(df):
            observed.write.format("noop").mode("append").save()
            materialized = df.toDF(*df.columns)
        else:
            materialized = checkpoint(observed)
        metrics = dict(observation.get)
        return cls(materialized, metrics.pop("_rows"), metrics)

    @classmethod
    def of_each(cls, *tables: DataFrame) -> list["Dimension"]:
        """Materialize and measure several tables concurrently."""
        return (
            run_concurrently(
                tables[0].sparkSession, *(partial(cls.of, df) for df in tables)
            )
            if tables
            else []
        )

    def select(self, *names: str, **aliases: str) -> "Dimension":
        """Select a subset of the columns. Pass `new="old"` to rename one."""
        sources = {name: name for name in names} | aliases
        df = self.rows.select(*sources.values()).toDF(*sources)
        return Dimension(
            df,
            self.row_count,
            {name: self.column_bytes[source] for name, source in sources.items()},
        )

    @property
    def fits_broadcast(self) -> bool:
        """Whether the measured size is within the session's broadcast limit."""
        return sum(self.column_bytes.values()) <= _broadcast_limit(
            self.rows.sparkSession
        )


def lookup(
    df: DataFrame,
    dimension: DataFrame | Dimension,
    keys: Sequence[str],
    how: Literal["left", "inner", "semi", "anti"] = "left",
    *,
    skew_like: DataFrame | Lanes | None = None,
) -> DataFrame:
    """Join `df` to `dimension` on equal, non-null `keys`. Duplicate keys in the dimension multiply rows.

    The dimension is eagerly materialized and measured. If it is small, it is broadcast and `df` is not shuffled.
    If it is large but `df` is small, as in an incremental batch, it is first filtered to the keys of `df`.
    Otherwise both sides are shuffled, with the hot keys of `df` salted. Measuring skew scans the join keys;
    `skew_like` can supply a cheaper DataFrame with the same keys, or precomputed `Lanes`.

    Filter `df` before the lookup. Column pruning still works through a salted join, but predicate pushdown does not.
    """
    keys = list(keys)
    if isinstance(dimension, DataFrame):
        lookup_df = (
            dimension.select(*keys).distinct() if how in ("semi", "anti") else dimension
        )
        dimension = Dimension.of(lookup_df.dropna(subset=keys))
    _require_same_types(df, dimension.rows, keys)

    if not dimension.fits_broadcast:
        salting = (
            skew_like
            if isinstance(skew_like, Lanes)
            else Lanes.measure(skew_like or df, keys)
        )
        if salting.row_count * _FEW_ROWS_RATIO < dimension.row_count:
            dimension = Dimension.of(lookup(dimension.rows, df, keys, "semi"))

    if dimension.fits_broadcast:
        joined = df.join(broadcast(dimension.rows), keys, how)
    else:
        joined = _salted_join(df, dimension, keys, how, salting, "merge")
    return joined.select(*dict.fromkeys([*df.columns, *joined.columns]))


def lookup_dimensions(df: DataFrame, dimensions: Mapping[str, Dimension]) -> DataFrame:
    """Left-join `df` to several dimensions, each on a single join key. Skew is measured in one pass for all of them."""
    large_dim_keys = [
        key for key, dimension in dimensions.items() if not dimension.fits_broadcast
    ]
    salting = dict(
        zip(large_dim_keys, Lanes.measure_each(df, [[key] for key in large_dim_keys]))
    )
    for key, dimension in dimensions.items():
        df = lookup(df, dimension, [key], skew_like=salting.get(key))
    return df


def lookup_with_hot_key_broadcast(
    df: DataFrame, dimensions: Mapping[str, Dimension]
) -> DataFrame:
    """Like `lookup_dimensions`, for deterministic input that is cheaper to rescan than to shuffle.

    If a dimension is too large to broadcast, as many of its hottest keys as fit are broadcast. Rows with those keys
    are joined map-side, and only the rest are shuffled. The choice of keys never affects the result. A dimension
    that only maps its keys to sequence numbers is packed first. If it then fits entirely, its join needs no shuffle.
    """
    large_dim_keys = [
        key for key, dimension in dimensions.items() if not dimension.fits_broadcast
    ]
    salting = dict(
        zip(large_dim_keys, Lanes.measure_each(df, [[key] for key in large_dim_keys]))
    )
    joined = df
    for key, dimension in dimensions.items():
        if key not in salting or salting[key].row_count <= dimension.row_count:
            joined = lookup(joined, dimension, [key], skew_like=salting.get(key))
            continue
        _require_same_types(df, dimension.rows, [key])
        if numbering := Numbering.pack(
            dimension.rows, key, _broadcast_limit(df.sparkSession)
        ):
            joined = numbering.add_to(joined)
            continue
        hot_rows = _select_hot_key_rows(
            dimension, df.select(key), salting[key].row_count
        )
        matched, remaining = (
            (None, joined)
            if hot_rows is None
            else _split_by_broadcast(joined, hot_rows, key)
        )
        shuffled = _salted_join(
            remaining,
            dimension,
            [key],
            "left",
            salting[key],
            _choose_join_strategy(dimension, key),
        )
        columns = dict.fromkeys([*joined.columns, *dimension.rows.columns])
        joined = (
            shuffled if matched is None else matched.unionByName(shuffled)
        ).select(*columns)
    return joined


def lookup_as_of(
    df: DataFrame, versions: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Join each row to the latest version of its key that took effect on or before its `date_col`.

    `versions` must have the `keys`, its start date in a column also named `date_col`, and at most one row per key
    and date. A null key or date matches nothing. Rows and versions are sorted together, so the cost grows with
    the sum of their sizes rather than the product.
    """
    keys = list(keys)
    _require_same_types(df, versions, [*keys, date_col])
    value_cols = [name for name in versions.columns if name not in (*keys, date_col)]
    starts = versions.dropna(subset=[*keys, date_col]).select(
        *keys, date_col, struct(*value_cols).alias("_starts")
    )

    salting = Lanes.measure(df, keys)
    timeline = salting.spread(df, df.columns).unionByName(
        salting.replicate(starts), allowMissingColumns=True
    )
    is_input = isnull("_starts")
    window = (
        Window.partitionBy(*keys, SALT)
        .orderBy(date_col, is_input)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    forward_filled = timeline.withColumn(
        "_valid", last("_starts", ignorenulls=True).over(window)
    )
    return forward_filled.where(is_input).select(*df.columns, "_valid.*")


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise `DuplicateKeyError` if `df` has duplicate non-null `keys`, which could multiply rows in a lookup."""
    duplicate = (
        df.dropna(subset=list(keys)).groupBy(*keys).count().where("count > 1").first()
    )
    if duplicate is not None:
        raise DuplicateKeyError(
            f"{', '.join(keys)} is not unique, for example {duplicate.asDict()}"
        )


def _salted_join(
    df: DataFrame,
    dimension: Dimension,
    keys: list[str],
    how: str,
    salting: Lanes,
    join_hint: str,
) -> DataFrame:
    replicated = salting.replicate(dimension.rows.dropna(subset=keys))
    return (
        salting.spread(df)
        .join(replicated.hint(join_hint), [*keys, SALT], how)
        .drop(SALT)
    )


def _choose_join_strategy(dimension: Dimension, key: str) -> str:
    """Prefer a hash join, which avoids sorting and spilling, if each dimension partition fits in memory."""
    spark = dimension.rows.sparkSession
    is_small = (
        sum(dimension.column_bytes.values()) / shuffle_partitions(spark)
        <= _MAX_HASH_PARTITION_BYTES
    )
    return (
        "shuffle_hash"
        if is_small and max(Lanes.measure(dimension.rows, [key]).by_slot) == 1
        else "merge"
    )


def _select_hot_key_rows(
    dimension: Dimension, keys_df: DataFrame, key_count: int
) -> DataFrame | None:
    """Return all dimension rows for the most frequent keys in single-column `keys_df`, up to the broadcast limit."""
    (key,), budget = keys_df.columns, _broadcast_limit(keys_df.sparkSession)
    if budget <= 0:
        return None
    sample_size = min(
        _SAMPLE_RATIO
        * dimension.row_count
        * budget
        / sum(dimension.column_bytes.values()),
        key_count,
    )
    frequencies = (
        keys_df.sample(sample_size / key_count, seed=0)
        .groupBy(key)
        .agg(count("*").alias("_demand"))
    )
    sampled = checkpoint(dimension.rows.join(frequencies.hint("merge"), key))
    stats = (
        sampled.groupBy("_demand")
        .agg(count("*"), sum(map(_estimate_column_bytes, dimension.rows.schema)))
        .collect()
    )
    covered_rows = min_frequency = 0
    for frequency, row_count, size in sorted(stats, reverse=True):
        if size > budget:
            break
        # A key's first occurrence in the sample only shows that it exists, so it does not count towards coverage.
        budget = budget - size
        covered_rows = covered_rows + row_count * (frequency - 1)
        min_frequency = frequency
    if covered_rows < sample_size * _MIN_BROADCAST_COVERAGE:
        return None
    return sampled.where(col("_demand") >= min_frequency).drop("_demand")


def _split_by_broadcast(
    df: DataFrame, hot_rows: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key is null or in `hot_rows`, left-joined to it, and the remaining rows, unchanged.

    Both branches reference every column of `hot_rows` and filter above the same join, so Spark reuses one broadcast.
    """
    hot_rows = hot_rows.withColumnRenamed(key, "_match")
    joined = df.join(broadcast(hot_rows), col(key) == col("_match"), "left")
    joined = with_column_no_pushdown(
        joined, "_is_done", reduce(or_, map(isnotnull, hot_rows.columns), isnull(key))
    )
    return joined.where("_is_done").drop("_match", "_is_done"), joined.where(
        "NOT _is_done"
    ).select(*df.columns)


def _require_same_types(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> None:
    """Require matching key types: equal values of different types hash differently, so their salts would not match."""
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for key in keys:
        if left_types[key] != right_types[key]:
            raise TypeError(
                f"{key} is {left_types[key]} on one side and {right_types[key]} on the other"
            )


def _estimate_column_bytes(field: StructField) -> Column:
    fixed_bytes = count("*") * _BYTES_PER_VALUE
    if isinstance(field.dataType, _VARIABLE_SIZE_TYPES):
        return fixed_bytes + total(octet_length(col(field.name).cast("string")))
    return fixed_bytes


def _broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes, or a negative value if the session disables broadcasts."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    threshold = int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
    return min(threshold * _COMPRESSION_RATIO, _MAX_BROADCAST_BYTES)
