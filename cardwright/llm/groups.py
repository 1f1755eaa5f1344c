"""Group linked sets of duplicates into labelled connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from cardwright.plans.basics import join_skewed
from cardwright.plans.components import connected_components


def with_connected_components(nodes_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Add ``group_first`` to ``(node, first)`` rows: the minimum ``first`` in the node's connected component.

    ``links_df`` supplies the edges. ``first`` may be of any orderable type, and its null values are ignored.
    """
    components_df = nodes_df.join(connected_components(links_df), "node", "left")
    components_df = components_df.withColumn("component", coalesce("component", "node"))
    min_keys_df = components_df.groupBy("component").agg(
        F.min("first").alias("group_first")
    )
    return join_skewed(components_df, min_keys_df, "component").drop("component")
