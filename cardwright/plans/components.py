"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A path of n nodes needs about
log n iterations, and a high-degree node's neighbours are only aggregated, never collected into a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from cardwright.plans.basics import join_skewed, materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, component)`` assignments for a two-column edge list.

    Each component is identified by its lowest node id. That node itself is omitted from the result.
    """
    source, target = edge_list.columns
    edges = _materialize_distinct_edges(
        edge_list.select(
            greatest(source, target).alias("high"), least(source, target).alias("low")
        )
    )
    while not _is_star_forest(edges):
        edges = _materialize_distinct_edges(_small_star(_large_star(edges)))
    return edges.select(col("high").alias("node"), col("low").alias("component"))


def _materialize_distinct_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.where(col("high") != col("low")).distinct())


def _lowest_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of that node and its neighbours."""
    joined = join_skewed(edges, _lowest_neighbours(edges, "low"), "low", "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to its lowest neighbour."""
    joined = join_skewed(edges, _lowest_neighbours(edges, "high"), "high")
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(high.alias("high"), col("lowest").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    return (
        endpoints.groupBy("node")
        .agg((bool_or("is_leaf") & (count("*") > 1)).alias("open"))
        .where("open")
        .isEmpty()
    )
