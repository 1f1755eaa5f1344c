"""Compute the subtree totals of a forest by centroid decomposition.

A component's *centroid* is the deepest node whose subtree holds more than half of the component's weight. The
centroid's subtree is summed once, and the sum is added to every node on the path from the centroid to the component's
root (``top``). Removing the centroid leaves components of at most half the weight, which are split recursively. Each
node therefore contributes to each ancestor exactly once, at the first centroid between them, and the number of levels
is logarithmic in the weight, however deep or unbalanced the tree is.

Large components are split with Spark aggregations and many-to-one joins. The resulting small components are
partitioned across tasks, which continue the same decomposition, vectorized over thousands of components at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, when

from cardwright.plans.basics import (
    join_skewed,
    materialize,
    materialize_with_metrics,
    union_all,
)

# Components with at most this many nodes are processed in a single task. Affects the plan, never the result.
TASK_NODES = 1024
# A small forest is split further, down to this size, until it has a component for every shuffle partition.
MIN_TASK_NODES = 64


def subtree_totals(
    nodes: DataFrame,
    walks: DataFrame,
    values: Sequence[str],
    task_nodes: int = TASK_NODES,
) -> DataFrame:
    """Return each ``node`` with the integer columns in ``values`` summed over its subtree, including itself.

    ``nodes`` has one row per node, with ``node``, ``parent`` (null for a root), ``depth``, ``weight`` and ``walk``. A
    node's weight must exceed the sum of its children's. ``walks`` holds the ``(walk, parent, node)`` edges of paths
    starting at a root. Each node references any walk that passes through it, which is used to look up its ancestors.
    """
    remaining = nodes.select("node", "parent", "depth", "weight", "walk", *values)
    roots = walks.where(col("parent").isNull()).select("walk", col("node").alias("top"))
    remaining, n_nodes = materialize_with_metrics(
        join_skewed(remaining, roots, "walk"), count("*")
    )
    nodes_per_partition = n_nodes // int(
        nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    task_nodes = min(task_nodes, max(nodes_per_partition, MIN_TASK_NODES))
    small_components = []
    partial_totals = []
    while True:
        sizes = remaining.groupBy("top").agg(
            count("*").alias("n_nodes"), F.max("weight").alias("top_weight")
        )
        large_components = materialize(
            sizes.where(col("n_nodes") > task_nodes).drop("n_nodes")
        )
        if large_components.isEmpty():
            break
        small_components.append(
            join_skewed(remaining, large_components, "top", "left_anti")
        )
        remaining, path_totals = _split(
            join_skewed(remaining, large_components, "top"), walks, values
        )
        partial_totals.append(path_totals)
    partial_totals.append(
        _roll_up_in_partitions(union_all([*small_components, remaining]), values)
    )
    return (
        union_all(partial_totals)
        .groupBy("node")
        .agg(*(F.sum(name).alias(name) for name in values))
    )


def _split(
    members: DataFrame, walks: DataFrame, values: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split one level. Return the remaining nodes with their new ``top``, and the centroid-to-root path totals."""
    # Two siblings can't both hold over half of the weight, so the nodes that do form the centroid-to-root path.
    on_path = 2 * col("weight") > col("top_weight")
    centroids = (
        members.where(on_path)
        .groupBy("top")
        .agg(F.max(struct("depth", "node", "weight")).alias("centroid"))
    )
    split_nodes = centroids.select("top", col("centroid.node").alias("parent"))
    branches = join_skewed(walks, split_nodes, "parent").select(
        "top", "walk", col("node").alias("branch")
    )
    tagged = materialize(
        join_skewed(members, centroids, "top")
        .transform(join_skewed, branches, ["top", "walk"], "left")
        .select(
            *members.drop("weight", "top_weight").columns,
            on_path.alias("on_path"),
            (col("weight") - when(on_path, col("centroid.weight")).otherwise(0)).alias(
                "weight"
            ),
            when(col("depth") > col("centroid.depth"), col("branch")).alias("branch"),
        )
    )
    is_centroid = col("weight") == 0
    centroid_subtrees = tagged.where(is_centroid | col("branch").isNotNull())
    totals = centroid_subtrees.groupBy("top").agg(
        *(F.sum(name).alias(name) for name in values)
    )
    path_totals = join_skewed(
        tagged.where("on_path").select("top", "node"), totals, "top"
    ).drop("top")
    return (
        tagged.where(~is_centroid)
        .withColumn("top", coalesce("branch", "top"))
        .drop("branch", "on_path"),
        path_totals,
    )


def _roll_up_in_partitions(members: DataFrame, values: Sequence[str]) -> DataFrame:
    def roll_up_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for forest in _align_batches_to_components(batches):
            # A component root's parent is a previously removed centroid, so it is not in any component.
            parents = (
                pc.index_in(forest["parent"], forest["node"]).fill_null(-1).to_numpy()
            )
            node_values = np.column_stack([forest[name].to_numpy() for name in values])
            totals = roll_up(parents, forest["weight"].to_numpy(), node_values)
            yield pa.record_batch([forest["node"], *totals.T], names=["node", *values])

    partitioned = (
        members.select("top", "node", "parent", "weight", *values)
        .repartition("top")
        .sortWithinPartitions("top")
    )
    schema = ", ".join(
        [f"node {dict(members.dtypes)['node']}", *(f"{name} long" for name in values)]
    )
    return partitioned.mapInArrow(roll_up_partition, schema)


def _align_batches_to_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no component spans a batch boundary."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch]).combine_chunks()
        last_start = pc.index(table["top"], table["top"][-1]).as_py()
        yield from filter(len, table[:last_start].to_batches())
        pending = table[last_start:].to_batches()
    yield from pending


def roll_up(parents: np.ndarray, weights: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Compute subtree totals for an array-encoded forest, splitting all components at once. Roots have parent -1."""
    indices = np.arange(len(parents))
    weights = weights.copy()
    totals = np.zeros_like(values, np.int64)
    pointers = np.where(parents < 0, indices, parents)
    roots = _find_roots(pointers)
    while weights.any():
        on_path = 2 * weights > weights[roots]
        centroid_weights = weights.copy()
        np.minimum.at(centroid_weights, roots[on_path], weights[on_path])
        is_centroid = on_path & (weights == centroid_weights[roots])
        pointers = np.where(is_centroid | is_centroid[pointers], indices, pointers)
        new_roots = _find_roots(pointers)

        in_centroid_subtree = is_centroid | (new_roots != roots)
        centroid_totals = np.zeros_like(totals)
        np.add.at(
            centroid_totals, roots[in_centroid_subtree], values[in_centroid_subtree]
        )
        totals[on_path] += centroid_totals[roots[on_path]]
        weights[on_path] -= centroid_weights[roots[on_path]]
        roots = new_roots
    return totals


def _find_roots(pointers: np.ndarray) -> np.ndarray:
    while ((next_pointers := pointers[pointers]) != pointers).any():
        pointers = next_pointers
    return pointers
