"""Frequent itemset mining with exact support counts. Each order is treated as a set of distinct products.

Orders of every size are included. Three optimizations limit the work without changing the result:

- Itemsets are extended one product at a time, and only from frequent subsets (Apriori pruning).
- Item IDs are assigned in ascending order of frequency, so popular products rarely appear in an itemset's prefix.
- All orders with more than `LARGEST_ORDINARY` products are treated as large orders ("giant" in column names). Each
  product has a bitmap of the large orders that contain it, and an itemset's support among them is the bit count of
  the intersection of its bitmaps. An itemset with support t must occur in a regular order or in t large orders, so
  a large order only generates candidates from products that also occur in at least t - 1 larger orders.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    desc,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    sort_array,
    struct,
    zeroifnull,
)

from smelthouse.functions.amounts import total
from smelthouse.operators.frames import union_all
from smelthouse.operators.joins import Dimension, lookup, lookup_dimensions
from smelthouse.operators.ordering import with_surrogate_key
from smelthouse.operators.pairs import tiled_pairs
from smelthouse.storage.scratch import checkpoint

LARGEST_ORDINARY = 64

_LARGE_ORDERS_PER_BLOCK = 63
_ORDER_KEY_COLUMNS = ["order", "is_giant"]


def find_frequent_pairs(lines: DataFrame, fewest_orders: int = 3) -> DataFrame:
    """Return product pairs that occur in at least `fewest_orders` orders, with their lift."""
    baskets = _Baskets(lines, fewest_orders)
    pair_columns = ["first", "second"]
    frequent_pairs = baskets.frequent(
        tiled_pairs(baskets.items, _ORDER_KEY_COLUMNS, "item"), pair_columns
    )
    a = least(*pair_columns)
    b = greatest(*pair_columns)
    lift_denominator = a["orders"].cast("double") * b["orders"]
    return baskets.named(frequent_pairs.rows, pair_columns).select(
        a["number"].alias("product_a"),
        b["number"].alias("product_b"),
        col("order_count").alias("pair_orders"),
        a["orders"].alias("orders_a"),
        b["orders"].alias("orders_b"),
        (
            col("order_count").cast("double") * baskets.order_count / lift_denominator
        ).alias("lift"),
    )


def find_frequent_itemsets(
    lines: DataFrame,
    max_size: int = 4,
    fewest_orders: int = 5,
    one_order_in: int = 5000,
) -> DataFrame:
    """Return itemsets of size 2 to `max_size` with order count >= `fewest_orders` and support >= 1 / `one_order_in`."""
    baskets = _Baskets(lines, fewest_orders, one_order_in)
    product_columns = [f"product_{position}" for position in range(1, max_size + 1)]
    order_itemsets = baskets.items.toDF(*_ORDER_KEY_COLUMNS, product_columns[0])
    levels = []
    for size in range(2, max_size + 1):
        # Generate candidates by joining frequent itemsets from the same order that differ only in their last item.
        item_columns = product_columns[:size]
        candidates = tiled_pairs(
            order_itemsets, [*_ORDER_KEY_COLUMNS, *item_columns[:-2]], item_columns[-2]
        ).toDF(*_ORDER_KEY_COLUMNS, *item_columns)
        levels.append(baskets.frequent(candidates, item_columns))
        if size < max_size:
            # Candidates far outnumber their input rows, so recompute them instead of materializing them.
            order_itemsets = checkpoint(
                lookup(
                    candidates, levels[-1].select(*item_columns), item_columns, "semi"
                )
            )

    itemsets = baskets.named(union_all(level.rows for level in levels), product_columns)
    product_numbers = sort_array(
        array_compact(array(*(f"{column}.number" for column in product_columns)))
    )
    products = (
        get(product_numbers, index).alias(column)
        for index, column in enumerate(product_columns)
    )
    return itemsets.select(
        *products, F.size(product_numbers).alias("bundle_size"), "order_count"
    )


class _Baskets:
    """Encoded order baskets. `items` has one row per `order` and product ID (`item`) used to generate candidates."""

    def __init__(
        self, lines: DataFrame, fewest_orders: int, one_order_in: float = math.inf
    ):
        order_products = lines.select(
            col("order_number").alias("order"), col("product_number").alias("number")
        )
        order_products = checkpoint(order_products.dropna().distinct())
        order_sizes = checkpoint(order_products.groupBy("order").count())
        self.order_count = order_sizes.count()
        self._needed = max(fewest_orders, math.ceil(self.order_count / one_order_in))

        products = order_products.groupBy("number").agg(count("*").alias("orders"))
        products = with_surrogate_key(
            products.where(col("orders") >= self._needed), ["orders", "number"], "item"
        )
        self._products = Dimension.of(
            products.withColumn("product", struct("number", "orders"))
        )
        large_orders = with_surrogate_key(
            order_sizes.where(col("count") > LARGEST_ORDINARY),
            [desc("count"), "order"],
            "giant",
            0,
        )
        dimensions = {
            "number": self._products.select("number", "item"),
            "order": Dimension.of(large_orders.drop("count")),
        }
        encoded_items = checkpoint(
            lookup_dimensions(order_products, dimensions)
            .dropna(subset="item")
            .drop("number")
        )

        # Bitmaps are sparse: one row per product and block of large orders, omitting blocks with no bits set.
        order_bit = call_function(
            "shiftleft",
            lit(1).cast("bigint"),
            (col("giant") % _LARGE_ORDERS_PER_BLOCK).cast("int"),
        )
        large_order_items = encoded_items.dropna(subset="giant").withColumn(
            "block", floor(col("giant") / _LARGE_ORDERS_PER_BLOCK)
        )
        masks = large_order_items.groupBy("item", "block").agg(
            bit_or(order_bit).alias("mask")
        )
        running_count = F.sum(bit_count("mask")).over(
            Window.partitionBy("item").orderBy("block")
        )
        self._masks = Dimension.of(masks.withColumn("so_far", running_count))
        self._giant_counts = Dimension.of(
            self._masks.rows.groupBy("item").agg(F.max("so_far").alias("giants"))
        )

        larger_order_count = col("so_far") - bit_count(
            col("mask").bitwiseAND(-order_bit)
        )
        items_with_masks = lookup(large_order_items, self._masks, ["item", "block"])
        candidate_items = checkpoint(
            items_with_masks.where(larger_order_count >= self._needed - 1)
        )
        items = union_all([encoded_items.where(isnull("giant")), candidate_items])
        self.items = items.select("order", isnotnull("giant").alias("is_giant"), "item")

    def frequent(self, candidates: DataFrame, item_columns: Sequence[str]) -> Dimension:
        """Return frequent itemsets with their `order_count`, given one candidate row per itemset and order."""
        rarest_column, *other_columns = item_columns
        regular_counts = candidates.groupBy(*item_columns).agg(
            count_if(~col("is_giant")).alias("count")
        )
        support_bounds = lookup(
            regular_counts,
            self._giant_counts.select("giants", **{rarest_column: "item"}),
            [rarest_column],
        )
        pruned_candidates = checkpoint(
            support_bounds.where(
                col("count") + zeroifnull("giants") >= self._needed
            ).drop("giants")
        )

        itemsets = blocks = lookup(
            pruned_candidates,
            self._masks.select("block", shared="mask", **{rarest_column: "item"}),
            [rarest_column],
        )
        for column in other_columns:
            masks = self._masks.select("block", "mask", **{column: "item"})
            itemsets = lookup(itemsets, masks, [column, "block"], skew_like=blocks)
            itemsets = itemsets.withColumn(
                "shared", col("shared").bitwiseAND(col("mask"))
            ).drop("mask")
        order_count = F.max("count") + total(bit_count("shared"))
        itemsets = itemsets.groupBy(*item_columns).agg(order_count.alias("order_count"))
        return Dimension.of(itemsets.where(col("order_count") >= self._needed))

    def named(self, itemsets: DataFrame, item_columns: Sequence[str]) -> DataFrame:
        """Replace each item ID with a struct of the product's `number` and `orders`."""
        decoded = itemsets
        for column in item_columns:
            decoded = lookup(
                decoded,
                self._products.select("product", **{column: "item"}),
                [column],
                skew_like=itemsets,
            )
            decoded = decoded.drop(column).withColumnRenamed("product", column)
        return decoded
