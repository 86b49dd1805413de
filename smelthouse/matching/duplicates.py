"""Deterministic duplicate customer detection, by shared customer number or by near-identical personal data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    lower,
)

from smelthouse.functions.codes import UNKNOWN
from smelthouse.functions.text import is_blank
from smelthouse.operators.components import (
    connected_components,
    build_edges_by_shared_key,
)
from smelthouse.operators.joins import lookup
from smelthouse.operators.pairs import find_single_edit_pairs, tiled_pairs
from smelthouse.storage.scratch import checkpoint


def cluster_by_customer_number(records: DataFrame) -> DataFrame:
    """Assign each customer id to a cluster of ids that are transitively linked by shared customer numbers."""
    records = records.dropna(subset="cst_id")
    edges = build_edges_by_shared_key(
        records.where(~is_blank(col("cst_key"))), ["cst_key"], "cst_id"
    )
    components = connected_components(edges).toDF("cst_id", "cluster_id")
    cluster_sizes = components.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    members = (
        records.select("cst_id", col("cst_id").alias("cluster_id"))
        .unionByName(components)
        .groupBy("cst_id")
        .agg(F.min("cluster_id").alias("cluster_id"))
    )
    return lookup(members, cluster_sizes, ["cluster_id"], skew_like=components).fillna(
        1, "cluster_size"
    )


def find_near_duplicates(customers: DataFrame) -> DataFrame:
    """Return customer pairs with the same birth date and country whose full names are within edit distance 1.

    Identical names within a block are deduplicated before the fuzzy match and represented by their smallest
    customer id. Only the matching pairs are expanded back to individual customers.
    """
    block_keys = ["birth_date", "country"]
    has_full_name = (col("first_name") != "") & (col("last_name") != "")
    candidates = checkpoint(
        customers.where(
            has_full_name & isnotnull("birth_date") & (col("country") != UNKNOWN)
        ).select(
            "customer_id",
            *block_keys,
            lower(concat_ws(" ", "first_name", "last_name")).alias("name"),
        )
    )
    spellings = checkpoint(
        candidates.groupBy(*block_keys, "name").agg(
            F.min("customer_id").alias("spelling")
        )
    )
    members = checkpoint(
        lookup(candidates, spellings, [*block_keys, "name"]).select(
            "spelling", "customer_id"
        )
    )

    exact_pairs = tiled_pairs(members, ["spelling"], "customer_id").select(
        "first", "second", lit(0)
    )
    fuzzy_pairs = find_single_edit_pairs(spellings, block_keys, "name", "spelling")
    for side in ("first", "second"):
        # Keep members on the left side of the join, where a skewed spelling is split across tasks.
        fuzzy_pairs = lookup(
            members.toDF(side, f"{side}_id"), fuzzy_pairs, [side], "inner"
        )
    fuzzy_pairs = fuzzy_pairs.select(
        least("first_id", "second_id"), greatest("first_id", "second_id"), lit(1)
    )
    return exact_pairs.union(fuzzy_pairs).toDF(
        "customer_id_a", "customer_id_b", "name_distance"
    )
