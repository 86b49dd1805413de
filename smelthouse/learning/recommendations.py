"""Product recommendations based on popularity within customer preference clusters.

Each customer belongs to the cluster (`taste`) that best explains their purchase history, and to a global cluster of
all customers. A product's score in a cluster is the share of members who purchased it, and its score for a customer
is the higher of its scores in their two clusters.

The top N by that score is exact, without cross joining customers with the catalogue. For a customer with k purchased
products, the top ten unpurchased ones are within the first k + 10 of each cluster's ranking, so the cost is linear in
the purchase history. Customers with small baskets share one candidate list per cluster, from which their purchases
are removed. Only large accounts need a row per candidate product.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    isnull,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
)

from smelthouse.learning.tastes import fit_preference_clusters
from smelthouse.operators.frames import union_all
from smelthouse.operators.joins import Dimension, lookup
from smelthouse.operators.ordering import with_surrogate_key
from smelthouse.operators.ranking import top_per_key
from smelthouse.storage.scratch import checkpoint

# Pseudo-count added to each cluster's size to down-weight small clusters.
SMOOTHING = 20

_GLOBAL_CLUSTER_ID = -1
_POSITIONS_PER_CHUNK = 10_000
_FEW_PRODUCTS = 200


def recommend_products(
    lines: DataFrame, cutoff: date, picks: int = 10, taste_count: int = 16
) -> DataFrame:
    """Return the top `picks` unpurchased products for each customer who ordered before `cutoff`.

    A customer gets fewer only if fewer such products were ever sold. Ties are broken by ascending product number.
    """
    purchases = lines.where(col("order_date") < cutoff).select(
        "customer_id", "product_number"
    )
    history = checkpoint(purchases.dropna().distinct())
    cluster_ids = explode(array("taste", lit(_GLOBAL_CLUSTER_ID)))
    customers = fit_preference_clusters(history, taste_count)
    memberships = customers.withColumn("taste", cluster_ids)
    has_small_basket = col("owned") <= _FEW_PRODUCTS
    large_accounts = Dimension.of(customers.where(~has_small_basket))
    large_account_history = lookup(history, large_accounts, ["customer_id"], "inner")
    small_account_history = lookup(
        history, large_accounts.select("customer_id"), ["customer_id"], "anti"
    ).repartition("customer_id")
    baskets = small_account_history.groupBy("customer_id").agg(
        collect_list("product_number").alias("basket")
    )
    baskets = checkpoint(baskets.join(customers.hint("merge"), "customer_id"))
    cluster_purchases = union_all(
        [
            large_account_history,
            baskets.select("taste", explode("basket").alias("product_number")),
        ]
    )
    by_cluster_product = cluster_purchases.withColumn("taste", cluster_ids).groupBy(
        "taste", "product_number"
    )
    rankings = with_surrogate_key(
        by_cluster_product.count(),
        ["taste", desc("count"), "product_number"],
        "position",
    )

    position_bounds = rankings.groupBy("taste").agg(
        F.min("position").alias("first"), F.max("position").alias("last")
    )
    cluster_sizes = memberships.groupBy("taste").agg(
        count("*").alias("members"), F.max("owned").alias("most_owned")
    )
    cluster_stats = Dimension.of(position_bounds.join(cluster_sizes, "taste"))

    def get_max_position(basket_size: Column | int) -> Column:
        return least("last", col("first") + basket_size + picks - 1)

    popularity = lookup(rankings, cluster_stats, ["taste"]).withColumn(
        "share", col("count") / (col("members") + SMOOTHING)
    )
    top_products = popularity.where(
        col("position") <= get_max_position(col("most_owned"))
    )
    position_ranges = lookup(
        memberships.where(~has_small_basket), cluster_stats, ["taste"]
    ).withColumn("last", get_max_position(col("owned")))
    candidates = lookup(
        _explode_positions(position_ranges),
        top_products.select("position", "product_number", "share"),
        ["position"],
    )

    by_customer_product = union_all([candidates, large_account_history]).groupBy(
        "customer_id", "product_number"
    )
    unpurchased = by_customer_product.agg(
        F.max("share").alias("score"), F.max(isnull("share")).alias("bought")
    ).where("NOT bought")
    large_account_recs = top_per_key(
        unpurchased,
        ["customer_id"],
        [desc("score"), "product_number"],
        picks,
        "pick_rank",
    )
    small_account_recs = _select_top_recommendations(
        baskets,
        popularity.where(col("position") <= get_max_position(_FEW_PRODUCTS)),
        picks,
    )
    return small_account_recs.unionByName(
        large_account_recs.select(*small_account_recs.columns)
    )


def _select_top_recommendations(
    baskets: DataFrame, top_products: DataFrame, picks: int
) -> DataFrame:
    """Select each customer's top `picks` from the `top_products` of their two clusters, excluding their basket."""
    entry = struct((-col("share")).alias("order"), "product_number")
    candidate_lists = checkpoint(
        top_products.groupBy("taste").agg(collect_list(entry).alias("entries"))
    )
    global_entries = (
        candidate_lists.where(col("taste") == _GLOBAL_CLUSTER_ID)
        .select("entries")
        .scalar()
    )
    ranking = array_distinct(
        sort_array(concat("entries", global_entries))["product_number"]
    )
    candidates = lookup(
        baskets, candidate_lists.select("taste", ranking.alias("ranking")), ["taste"]
    )
    unpurchased = array_except(F.slice("ranking", 1, size("basket") + picks), "basket")
    recs = candidates.select(
        "customer_id",
        posexplode(F.slice(unpurchased, 1, picks)).alias("place", "product_number"),
    )
    return recs.select(
        "customer_id", (col("place") + 1).alias("pick_rank"), "product_number"
    )


def _explode_positions(position_ranges: DataFrame) -> DataFrame:
    """Return one row per `position` from `first` to `last`. Long ranges are chunked and repartitioned to avoid skew."""
    start = explode(sequence("first", "last", lit(_POSITIONS_PER_CHUNK))).alias("start")
    chunks = position_ranges.select("customer_id", start, "last").repartition(
        "customer_id", "start"
    )
    positions = sequence(
        "start", least("last", col("start") + _POSITIONS_PER_CHUNK - 1)
    )
    return chunks.select("customer_id", explode(positions).alias("position"))
