"""Iterative neighbour averaging on a graph, without shuffling one row per edge in each iteration.

Edges are grouped into adjacency lists once. Each iteration joins scores to those lists and partially aggregates
them by node before the shuffle. It therefore shuffles at most one partial sum per node and task, and never more
partial sums than there are edges.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from cardwright.plans.basics import MAX_BROADCAST_IDS, join_skewed, materialize

# Nodes above this degree are hubs. Their neighbours are hashed into lists of about this size to spread across tasks.
LIST_SIZE = 10_000
# 64 MB of ids.
EDGES_PER_TASK = 8_000_000


def make_neighbour_averager(
    edges: DataFrame, source: str, target: str, n_edges: int
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable function that computes the mean score of each target node's sources.

    The function maps ``(source, degree, score)`` to ``(target, degree, score)``, where ``degree`` must be the
    node's edge count. ``edges`` is read twice, so it should be materialized.
    """
    adjacency_lists = _build_adjacency_lists(edges, source, target, n_edges)
    # Each task shuffles its own partial sum per target, so use only as many partitions as cores and memory require.
    n_partitions = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_edges / EDGES_PER_TASK),
    )
    # A join directly over two shuffles would use the session's partition count. The rename adds a projection to avoid that.
    partitioned_lists = (
        adjacency_lists.repartition(n_partitions, source, "_list")
        .withColumnRenamed("_neighbours", "_targets")
        .hint("merge")
    )

    def average_scores(scores: DataFrame) -> DataFrame:
        list_index = explode(sequence(lit(0), _list_count(col("degree")) - 1)).alias(
            "_list"
        )
        replicated_scores = scores.select(source, list_index, "score").repartition(
            n_partitions, source, "_list"
        )
        return (
            partitioned_lists.join(replicated_scores, [source, "_list"])
            .select(explode("_targets").alias(target), "score")
            .groupBy(target)
            .agg(
                count("*").alias("degree"), (F.sum("score") / count("*")).alias("score")
            )
        )

    return average_scores


def _build_adjacency_lists(
    edges: DataFrame, source: str, target: str, n_edges: int
) -> DataFrame:
    hubs = (
        edges.groupBy(source)
        .agg(_list_count(count("*")).alias("_lists"))
        .where("_lists > 1")
    )
    can_broadcast = n_edges <= LIST_SIZE * MAX_BROADCAST_IDS
    return materialize(
        join_skewed(edges, broadcast(hubs) if can_broadcast else hubs, source, "left")
        .select(
            source,
            target,
            pmod(xxhash64(target), coalesce("_lists", lit(1))).alias("_list"),
        )
        # Repartition first: map-side aggregation would sort the edges a second time without shrinking the shuffle.
        .repartition(source, "_list")
        .groupBy(source, "_list")
        .agg(collect_list(target).alias("_neighbours"))
    )


def _list_count(degree: Column) -> Column:
    return ceil(degree / LIST_SIZE)
