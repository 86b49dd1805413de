"""Connected components, using the alternating star algorithm of Kiveris et al. (SoCC 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least, when

from smelthouse.operators.joins import lookup
from smelthouse.storage.scratch import checkpoint


def build_edges_by_shared_key(
    df: DataFrame, keys: Sequence[str], node_col: str
) -> DataFrame:
    """Connect nodes with equal, non-null `keys` by adding an edge from each to the smallest node in its group."""
    hubs = (
        df.groupBy(*keys)
        .agg(F.min(node_col).alias("_hub"), F.max(node_col).alias("_last"))
        .where("_hub < _last")
    )
    edges = lookup(df.select(*keys, node_col), hubs.drop("_last"), keys, "inner")
    return edges.select(node_col, "_hub")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its component.

    `edges` must have two columns of non-null nodes.
    """
    src, dst = edges.columns
    edges = checkpoint(
        _filter_descending_edges(edges.select(greatest(src, dst), least(src, dst)))
    )
    while True:
        undirected = edges.unionByName(edges.toDF("root", "node"))
        stats = undirected.groupBy("node").agg(
            F.min("root").alias("lowest"), count("*").alias("degree")
        )
        # Converged (every component is a star) once no node with a smaller neighbour has a degree above 1.
        observation = Observation()
        pending = count_if((col("lowest") < col("node")) & (col("degree") > 1)).alias(
            "unsettled"
        )
        parents = (
            stats.observe(observation, pending)
            .where("lowest < node")
            .select(col("node").alias("root"), "lowest")
        )
        large_star = lookup(edges, parents, ["root"]).select(
            "node", coalesce("lowest", "root").alias("root")
        )
        if observation.get["unsettled"] == 0:
            return edges
        edges = checkpoint(_small_star(large_star))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to the smallest of them."""
    joined = lookup(
        edges, edges.groupBy("node").agg(F.min("root").alias("lowest")), ["node"]
    )
    src = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return _filter_descending_edges(joined.select(src, "lowest"))


def _filter_descending_edges(edges: DataFrame) -> DataFrame:
    return edges.toDF("node", "root").where("node > root").distinct()
