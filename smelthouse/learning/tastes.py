"""Cluster customers by purchase history, using a multinomial mixture fitted by expectation maximisation (EM).

Each cluster (`taste`) is a distribution over products. Every iteration estimates these distributions from purchases
weighted by responsibility (M-step), then recomputes each customer's responsibilities from the likelihood of their
purchases (E-step). Purchases are partitioned into blocks once. An iteration shuffles only product weights, to and
from the blocks that contain each product.
"""

from collections.abc import Mapping
from contextlib import closing

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    collect_list,
    count,
    exp,
    explode,
    lit,
    log,
    pmod,
    shiftleft,
    shiftright,
    xxhash64,
)

from smelthouse.operators.frames import union_all
from smelthouse.operators.joins import Dimension, lookup
from smelthouse.session import settings
from smelthouse.storage.scratch import checkpoint

_NUM_ITERATIONS = 5

# Pseudo-count added for every product in every cluster to avoid zero probabilities.
_PRIOR = 0.5

# Weights are fixed-point integers at this scale, so their sums are exact and order-independent.
_FIXED_POINT_SCALE = 10_000

# A probability is a ratio of 64-bit sums, so its log is above -44. In fixed point, that fits in a third of a long.
_CHANCE_BITS, _CHANCES_PER_LONG = 21, 3

_PURCHASES_PER_BLOCK = 4_000_000
_MAX_PRODUCTS_PER_CUSTOMER = 4000

# Lets Spark join tables co-partitioned by block without a shuffle, even though there is an additional join key.
COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def fit_preference_clusters(
    purchases: DataFrame,
    num_clusters: int,
    max_products: int = _MAX_PRODUCTS_PER_CUSTOMER,
) -> DataFrame:
    """Return each `customer_id` with their most likely cluster (`taste`, zero-based) and product count (`owned`).

    `purchases` has one row per `customer_id` and `product_number`, and is read many times.
    """
    cluster_cols = [f"taste_{index}" for index in range(num_clusters)]
    cluster_sums = [F.sum(cluster).alias(cluster) for cluster in cluster_cols]
    initial_cluster = pmod(xxhash64("customer_id"), lit(num_clusters))
    initial_weights = {
        cluster: _to_fixed_point((initial_cluster == index).cast("int"))
        for index, cluster in enumerate(cluster_cols)
    }
    responsibilities = purchases.withColumns(initial_weights)

    with closing(PurchaseBlocks(purchases, max_products)) as blocks, settings(
        purchases.sparkSession, COPARTITIONED_JOIN_CONF
    ):
        for _ in range(_NUM_ITERATIONS):
            totals = Observation()
            soft_counts = responsibilities.groupBy("product_number").agg(*cluster_sums)
            soft_counts = soft_counts.withColumns(
                {
                    cluster: col(cluster) + round(_PRIOR * _FIXED_POINT_SCALE)
                    for cluster in cluster_cols
                }
            )
            products = checkpoint(soft_counts.observe(totals, *cluster_sums))
            log_probs = {
                cluster: _to_fixed_point(log(col(cluster) / (totals.get[cluster] or 1)))
                for cluster in cluster_cols
            }
            scored = blocks.with_customer_sums(
                *_pack_log_probabilities(products, log_probs)
            )
            responsibilities = _softmax(scored, cluster_cols)

        log_likelihoods = array(*cluster_cols)
        best_cluster = array_position(log_likelihoods, array_max(log_likelihoods)) - 1
        return checkpoint(
            scored.groupBy("customer_id", best_cluster.alias("taste")).agg(
                count("*").alias("owned")
            )
        )


class PurchaseBlocks:
    """Purchases partitioned into blocks by customer and cached until closed. Lost blocks are recomputed from lineage.

    Accounts with more than `max_products` products are processed outside the blocks to avoid skewed tasks.
    """

    def __init__(
        self, purchases: DataFrame, max_products: int = _MAX_PRODUCTS_PER_CUSTOMER
    ):
        large_account_counts = (
            purchases.groupBy("customer_id").count().where(col("count") > max_products)
        )
        large_accounts = Dimension.of(large_account_counts.select("customer_id"))
        self._outside = (
            checkpoint(lookup(purchases, large_accounts, ["customer_id"], "semi"))
            if large_accounts.row_count
            else None
        )

        self._count = max(
            purchases.rdd.getNumPartitions(),
            purchases.count() // _PURCHASES_PER_BLOCK + 1,
        )
        block_id = pmod(F.hash("customer_id"), lit(self._count))
        block_purchases = lookup(
            purchases, large_accounts, ["customer_id"], "anti"
        ).withColumn("block", block_id)
        self._inside = (
            block_purchases.repartitionById(self._count, "block")
            .sortWithinPartitions("block", "customer_id")
            .cache()
        )
        block_products = self._inside.select("block", "product_number").distinct()
        self._routes = checkpoint(
            block_products.groupBy("product_number").agg(
                collect_list("block").alias("block")
            )
        )

    def with_customer_sums(
        self, products: DataFrame, exprs: Mapping[str, Column]
    ) -> DataFrame:
        """Return each purchase with the sums of `exprs` over all of that customer's purchases.

        The expressions are evaluated against `products`, which has one row per `product_number`.
        """
        replicated = products.join(
            self._routes.hint("merge"), "product_number"
        ).withColumn("block", explode("block"))
        copartitioned = replicated.repartitionById(self._count, "block").hint(
            "shuffle_hash"
        )
        customer_window = Window.partitionBy("block", "customer_id")
        block_purchases = self._inside.join(
            copartitioned, ["block", "product_number"]
        ).withColumns(exprs)
        block_purchases = block_purchases.withColumns(
            {name: F.sum(name).over(customer_window) for name in exprs}
        ).drop("block")
        if self._outside is None:
            return block_purchases
        large_account_purchases = self._outside.join(
            products.hint("merge"), "product_number"
        )
        large_account_sums = large_account_purchases.groupBy("customer_id").agg(
            *(F.sum(expr).alias(name) for name, expr in exprs.items())
        )
        return union_all(
            [
                block_purchases,
                lookup(self._outside, large_account_sums, ["customer_id"]),
            ]
        )

    def close(self) -> None:
        """Unpersist the cached blocks."""
        self._inside.unpersist()


def _pack_log_probabilities(
    products: DataFrame, log_probs: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, Column]]:
    """Bit-pack `log_probs` into as few longs as possible. Return the packed products and the unpacking expressions."""
    packed, unpacked = {}, {}
    for index, (cluster, log_prob) in enumerate(log_probs.items()):
        name = f"packed_{index // _CHANCES_PER_LONG}"
        shift = index % _CHANCES_PER_LONG * _CHANCE_BITS
        packed[name] = packed.get(name, 0) + shiftleft(-log_prob, shift)
        unpacked[cluster] = -shiftright(name, shift).bitwiseAND(2**_CHANCE_BITS - 1)
    return products.withColumns(packed).select("product_number", *packed), unpacked


def _softmax(df: DataFrame, cluster_cols: list[str]) -> DataFrame:
    """Convert log-likelihoods to probabilities that sum to one. Both are in fixed point."""
    df = df.withColumn("best", array_max(array(*cluster_cols)))
    df = df.withColumns(
        {
            cluster: exp((col(cluster) - col("best")) / _FIXED_POINT_SCALE)
            for cluster in cluster_cols
        }
    )
    df = df.withColumn("all", sum(map(col, cluster_cols)))
    return df.withColumns(
        {
            cluster: _to_fixed_point(col(cluster) / col("all"))
            for cluster in cluster_cols
        }
    )


def _to_fixed_point(value: Column) -> Column:
    return (value * _FIXED_POINT_SCALE).cast("bigint")
