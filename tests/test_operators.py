"""Test the generic operators against native Spark equivalents and brute-force implementations."""

import random
from collections import Counter
from datetime import date
from itertools import combinations, product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    desc,
    isnotnull,
    lead,
    lit,
    nullif,
    pmod,
    repeat,
    row_number,
    timestamp_add,
    when,
    xxhash64,
    zeroifnull,
)

from smelthouse.operators.components import connected_components
from smelthouse.operators.joins import (
    Dimension,
    DuplicateKeyError,
    lookup,
    lookup_as_of,
    require_unique,
)
from smelthouse.operators.ordering import (
    exact_percentiles,
    with_running_total,
    with_surrogate_key,
)
from smelthouse.operators.pairs import find_single_edit_pairs, tiled_pairs
from smelthouse.operators.periods import build_change_periods, with_validity_end
from smelthouse.operators.ranking import first_per_key
from smelthouse.session import settings
from tests.support import (
    assert_rows_equal,
    get_largest_partition_share,
    plan,
    to_tuples,
)

NUM_ROWS = 24_000


def create_skewed_df(spark, hot_key="7L"):
    """Return a DataFrame where half the rows share one key, using many partitions to mimic a large table."""
    return spark.range(NUM_ROWS, numPartitions=48).selectExpr(
        "id", f"if(id % 2 = 0, {hot_key}, id % 1001) AS key"
    )


def pseudorandom_column(salt: int, upper_bound: int):
    """Return a deterministic integer below `upper_bound` for each id, with 0 replaced by null."""
    return nullif(pmod(xxhash64("id", lit(salt)), lit(upper_bound)), lit(0)).cast("int")


def is_within_one_edit(left, right):
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )
    return any(
        left[prefix_len + i :] == right[prefix_len + j :]
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


@pytest.fixture
def dimension(spark):
    """Return a dimension with keys below 500, every tenth key duplicated, and one null key."""
    return spark.range(551).selectExpr(
        "nullif(if(id < 500, id, (id - 500) * 10), 500) AS key", "id AS value"
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_lookup_matches_native_join(spark, dimension, how, threshold):
    df = create_skewed_df(spark).union(create_skewed_df(spark, "NULL")).coalesce(8)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        result_df = lookup(df, dimension, ["key"], how)
        assert_rows_equal(
            result_df, df.join(dimension, "key", how).select(*result_df.columns)
        )


def test_lookup_broadcasts_by_measured_size_not_by_row_count(spark, dimension):
    wide_dim_df = dimension.withColumn("text", repeat(lit("x"), 2000))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        assert "Exchange hashpartitioning" not in plan(
            lookup(create_skewed_df(spark), dimension, ["key"])
        )
        assert "Broadcast" not in plan(
            lookup(create_skewed_df(spark), wide_dim_df, ["key"])
        )


def test_gigabyte_dimension_is_not_broadcast_despite_higher_threshold(spark, dimension):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4g"}):
        assert not Dimension(
            dimension, row_count=2**26, column_bytes={"key": 2**30}
        ).fits_broadcast


@pytest.mark.parametrize("hot_key", ["7L", "NULL"])
def test_lookup_distributes_duplicate_hot_key_rows_across_partitions(
    spark, dimension, as_if_large, hot_key
):
    df = create_skewed_df(spark, hot_key).drop("id")
    assert get_largest_partition_share(df.join(dimension, "key", "left")) > 0.5
    assert get_largest_partition_share(lookup(df, dimension, ["key"])) < 0.3


@pytest.mark.parametrize("how", ["left", "anti"])
def test_lookup_with_small_input_prefilters_large_dimension_to_avoid_shuffle(
    spark, how
):
    large_dim_df = spark.range(20_000).selectExpr("id % 10000 AS key", "id AS value")
    df = spark.range(20).selectExpr("nullif(id * 700, 0) AS key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        result_df = lookup(df, large_dim_df, ["key"], how)
        assert "Exchange hashpartitioning" not in plan(result_df)
        assert_rows_equal(result_df, df.join(large_dim_df, "key", how))


def test_lookup_rejects_mismatched_join_key_types(spark, dimension):
    with pytest.raises(TypeError, match="key"):
        lookup(spark.range(1).selectExpr("1 AS key"), dimension, ["key"])


def test_require_unique_ignores_null_keys(spark, dimension):
    require_unique(spark.range(4).selectExpr("if(id < 2, NULL, id) AS key"), ["key"])
    with pytest.raises(DuplicateKeyError):
        require_unique(dimension, ["key"])


def test_lookup_as_of_finds_effective_version_and_mitigates_skew(spark, as_if_large):
    df = create_skewed_df(spark).withColumn("day", pseudorandom_column(1, 40))
    version_rows = [
        (key, day, key * 100 + day)
        for key in range(20)
        for day in range(3 + key, 40, 9)
    ]
    versions_df = spark.createDataFrame(
        [*version_rows, (None, 1, -1), (7, None, -1)],
        "key bigint, day int, version int",
    )

    def get_version_as_of(key, day):
        return max(
            (
                version
                for k, start, version in version_rows
                if k == key and day and start <= day
            ),
            default=None,
        )

    result_df = lookup_as_of(df, versions_df, ["key"], "day")
    assert_rows_equal(
        result_df,
        [
            (row_id, key, day, get_version_as_of(key, day))
            for row_id, key, day in to_tuples(df)
        ],
    )
    assert get_largest_partition_share(result_df) < 0.3


def test_first_per_key_applies_window_group_limit_before_shuffle(spark):
    pre_shuffle_plan = plan(
        first_per_key(create_skewed_df(spark), ["key"], ["id"])
    ).partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_surrogate_key_matches_global_row_number_without_partition_skew(
    spark, as_if_large
):
    df = create_skewed_df(spark, "NULL").select(
        "key",
        when(isnotnull("key"), pseudorandom_column(1, 5).cast("string")).alias("text"),
    )
    result_df = with_surrogate_key(df, ["key", "text"], "number", first=11)
    assert_rows_equal(
        result_df, df.select(row_number().over(Window.orderBy("key", "text")) + 10, "*")
    )
    assert get_largest_partition_share(result_df) < 0.25


def test_running_total_sums_preceding_rows(spark, as_if_large):
    df = spark.range(2000).withColumn("amount", pseudorandom_column(1, 9))
    result_df, grand_total = with_running_total(
        df, [desc("amount"), "id"], "amount", "before"
    )
    preceding_window = Window.orderBy(desc("amount"), "id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    assert_rows_equal(
        result_df,
        df.withColumn("before", zeroifnull(F.sum("amount").over(preceding_window))),
    )
    assert grand_total == df.agg(F.sum("amount")).first()[0]


def test_exact_percentiles_for_key_spanning_multiple_range_partitions(
    spark, as_if_large
):
    df = (
        create_skewed_df(spark)
        .select(
            (col("key") % 30).alias("key"), pseudorandom_column(1, 10**6).alias("value")
        )
        .dropna()
    )
    values_by_key = {}
    for key, value in sorted(to_tuples(df)):
        values_by_key.setdefault(key, []).append(value)
    percentiles = {"lowest": 0, "median": 50, "high": 95, "highest": 100}
    assert_rows_equal(
        exact_percentiles(
            df.groupBy("key", "value").count(), ["key"], "value", "count", percentiles
        ),
        [
            (
                key,
                len(values),
                *(
                    values[max((len(values) * pct + 99) // 100, 1) - 1]
                    for pct in percentiles.values()
                ),
            )
            for key, values in values_by_key.items()
        ],
    )


def test_validity_end_matches_window_lead_without_partition_skew(spark, as_if_large):
    start_col = timestamp_add(
        "hour", pseudorandom_column(1, 12) * 9, lit("2024-01-01").cast("timestamp_ntz")
    )
    versions_df = create_skewed_df(spark, "NULL").select(
        "key", start_col.alias("start"), pseudorandom_column(2, 4).alias("serial")
    )
    result_df = with_validity_end(versions_df, ["key"], "start", ["serial"], "end")
    next_start_date = lead(col("start").cast("date")).over(
        Window.partitionBy("key").orderBy("start", "serial")
    )
    assert_rows_equal(
        result_df, versions_df.withColumn("end", date_sub(next_start_date, 1))
    )
    assert get_largest_partition_share(result_df) < 0.3


def test_change_periods_start_new_version_when_value_reverts(spark):
    days = [date(2024, 1, day) for day in range(1, 8)]
    states = [
        (1, days[0], None),
        (1, days[1], None),
        (1, days[3], "a"),
        (1, days[4], "a"),
        (1, days[6], None),
    ]
    assert_rows_equal(
        build_change_periods(
            spark.createDataFrame(states, "key int, day date, state string"),
            ["key"],
            "day",
            ["state"],
        ),
        [
            (1, 1, None, days[0], days[2]),
            (1, 2, "a", days[3], days[5]),
            (1, 3, None, days[6], None),
        ],
    )


def test_tiled_pairs_emits_each_pair_once_without_partition_skew(spark, as_if_large):
    group_sizes = {"single": 1, "two": 2, "one block": 8, "just over": 9, "large": 150}
    members = [
        (name, item) for name, size in group_sizes.items() for item in range(size)
    ]
    pairs_df = tiled_pairs(
        spark.createDataFrame(members, "name string, item int"),
        ["name"],
        "item",
        block_size=8,
    )
    assert_rows_equal(
        pairs_df,
        [
            (name, *pair)
            for name, size in group_sizes.items()
            for pair in combinations(range(size), 2)
        ],
    )
    assert get_largest_partition_share(pairs_df) < 0.3


def test_find_single_edit_pairs_matches_brute_force(spark):
    alphabet = "ab\U0001d538"
    words = [
        "".join(chars)
        for length in range(5)
        for chars in product(alphabet, repeat=length)
    ]
    words += ["a" * 3000 + suffix for suffix in ("", "b", "bb", "ba")]
    rows = [(row_id, row_id % 2, word) for row_id, word in enumerate(words)]

    assert_rows_equal(
        find_single_edit_pairs(
            spark.createDataFrame(rows, "id bigint, block int, word string"),
            ["block"],
            "word",
            "id",
        ),
        [
            (a[0], b[0])
            for a, b in combinations(rows, 2)
            if a[1] == b[1] and is_within_one_edit(a[2], b[2])
        ],
    )


def test_find_single_edit_pairs_handles_long_and_oversized_strings(spark):
    rng = random.Random(6)
    words = {"z" * 1_000_000}
    for length in (254, 255, 256, 257, 320, 321):
        word = "".join(rng.choices("abc\U0001d538", k=length))
        for pos in (0, 3, 4, 5, 100, length - 1, length):
            words |= {
                word[:pos] + inserted + word[pos + num_deleted :]
                for inserted in ("", "x")
                for num_deleted in (0, 1)
            }
    rows = [(row_id, 0, word) for row_id, word in enumerate(sorted(words))]
    assert_rows_equal(
        find_single_edit_pairs(
            spark.createDataFrame(rows, "id bigint, block int, word string"),
            ["block"],
            "word",
            "id",
        ),
        [
            (a[0], b[0])
            for a, b in combinations(rows, 2)
            if is_within_one_edit(a[2], b[2])
        ],
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(-150, 150), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, leaf) for leaf in range(1000, 2000)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(220)
    ]

    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            component_by_node[src] |= component_by_node[dst]
            component_by_node.update(
                dict.fromkeys(component_by_node[dst], component_by_node[src])
            )
    expected = [
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    ]

    assert max(Counter(root for _, root in expected).values()) == 999
    assert_rows_equal(
        connected_components(spark.createDataFrame(edges, "a bigint, b bigint")),
        expected,
    )
