"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is a grouped
minimum and a join, so adjacency lists are never collected, and the number of edges never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, when

from tillhouse.operators.joins import join_skewed
from tillhouse.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest node id that it is connected to.

    ``edges_df`` has two columns of node ids. The smallest node of each component has no output row.
    Runs until convergence, which takes about log2(n) iterations for a longest path of length n.
    """
    src, dst = edges_df.columns
    links_df = edges_df.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("component")
    )
    links_df = materialize(links_df.filter("node != component").distinct())
    while not _is_forest_of_stars(links_df):
        links_df = materialize(_small_star(_large_star(links_df)))
    return links_df


def _large_star(links_df: DataFrame) -> DataFrame:
    """Redirect each edge to its target's smallest neighbor, if that is smaller than the target."""
    min_neighbors_df = links_df.groupBy(col("node").alias("via")).agg(
        F.min("component").alias("smallest")
    )
    joined_df = join_skewed(
        links_df.withColumnRenamed("component", "via"), min_neighbors_df, "via", "left"
    )
    return joined_df.select("node", coalesce("smallest", "via").alias("component"))


def _small_star(links_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of those neighbors."""
    min_neighbors_df = links_df.groupBy("node").agg(
        F.min("component").alias("smallest")
    )
    joined_df = join_skewed(links_df, min_neighbors_df, "node", "left")
    is_smallest = col("component") == col("smallest")
    node = when(is_smallest, col("node")).otherwise(col("component"))
    return joined_df.select(
        node.alias("node"), col("smallest").alias("component")
    ).distinct()


def _is_forest_of_stars(links_df: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has no other edges."""
    endpoints_df = links_df.selectExpr(
        "stack(2, node, true, component, false) AS (id, points)"
    )
    nodes_df = endpoints_df.groupBy("id").agg(
        expr("bool_or(points) AND count(1) > 1 AS can_merge")
    )
    return nodes_df.filter("can_merge").isEmpty()
