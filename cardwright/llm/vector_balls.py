"""Exact similarity search within groups of vectors, for cases where graph search is slow or has missed links.

Each group is covered with balls, which are clusters packed into one row each. By the triangle inequality, balls whose
centres are far enough apart have no links and are pruned, while balls that are close enough are fully linked and only
need a sum. The remaining pairs are verified as matrix tiles, which emit link counts and a spanning tree, never pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    aggregate,
    col,
    expr,
    greatest,
    least,
    lit,
    struct,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cardwright.llm.batches import to_list_array, limit_arrow_batch_size
from cardwright.llm.vector_graph import (
    STEP_ROWS,
    cosine_similarity_matrix,
    union_components,
)
from cardwright.llm.vector_shards import assign_shards, normalize_rows, to_scaled_matrix
from cardwright.plans.basics import join_many_to_many, materialize, union_all

# Each row holds a node's partial link count and a root node in the same connected component.
LINKS = pa.schema({"node": pa.int64(), "n_links": pa.int64(), "root": pa.int64()})

# Tolerance well above the rounding error of an angle computed from a double-precision cosine.
_MARGIN = 1e-6


def cosine_to_angle(cosine: float) -> float:
    return math.acos(min(max(cosine, -1), 1))


def link_exactly(nodes: DataFrame, threshold: float, ball_rows: int) -> DataFrame:
    """Return materialized ``LINKS`` among ``(node, shard, vector, copies, is_member)`` rows in the same ``shard``.

    Two rows are only compared if at least one is a member. A node may be in several shards.
    """
    balls = materialize(_build_ball_cover(nodes, ball_rows))
    metadata = struct("ball", "centre", "radius", "total", "first", "is_member")
    left, right = (
        balls.select("shard", metadata.alias(side)) for side in ("one", "other")
    )
    cosine = aggregate(
        zip_with("one.centre", "other.centre", lambda a, b: a * b),
        lit(0.0),
        lambda acc, x: acc + x,
    )
    gap = acos(least(greatest(cosine, lit(-1.0)), lit(1.0))) - cosine_to_angle(
        threshold
    )
    radius_sum = col("one.radius") + col("other.radius") + _MARGIN
    pairs = materialize(
        join_many_to_many(left, right, ["shard"], salt="one.ball")
        .where("one.ball <= other.ball AND (one.is_member OR other.is_member)")
        .where(gap <= radius_sum)
        .withColumn("is_whole", (gap < -radius_sum) & expr("one.ball <> other.ball"))
        .select(
            "is_whole",
            *(col(side).dropFields("centre").alias(side) for side in ("one", "other")),
        )
    )
    fully_linked = pairs.where("is_whole")
    candidates = pairs.where("NOT is_whole")
    return materialize(
        union_all(
            [
                _aggregate_fully_linked_pairs(balls, fully_linked),
                _verify_tiles(balls, candidates, threshold),
            ]
        )
    )


def _build_ball_cover(nodes: DataFrame, ball_rows: int) -> DataFrame:
    """Return one row per ball, with its metadata and all its nodes packed into ``content``."""

    def pack_ball(rows: pa.Table) -> pa.Table:
        points = normalize_rows(to_scaled_matrix(rows["vector"]))
        vector_sum = points.sum(axis=0)
        centre = (
            vector_sum / norm
            if (norm := np.linalg.norm(vector_sum)) > _MARGIN
            else points[0]
        )
        columns = [rows[name].combine_chunks() for name in ("id", "copies", "vector")]
        lists = [
            to_list_array(values, [len(values)])
            for values in (*columns[:2], columns[2].flatten())
        ]
        return pa.table(
            {
                **{
                    "ball": rows["shard"][:1],
                    "shard": rows["group"][:1],
                    "is_member": rows["is_member"][:1],
                },
                **{
                    "centre": [centre],
                    "radius": [cosine_to_angle((points @ centre).min())],
                },
                **{
                    "total": [columns[1].to_numpy().sum()],
                    "first": [columns[0].to_numpy().min()],
                },
                "content": pa.StructArray.from_arrays(
                    lists, ["nodes", "copies", "values"]
                ),
            }
        )

    rekeyed_nodes = nodes.selectExpr(
        "xxhash64(node, shard) AS node",
        "xxhash64(shard, is_member) AS shard",
        "node AS id",
        "shard AS group",
        "vector",
        "copies",
        "is_member",
    )
    schema = f"""ball long, shard long, is_member boolean, centre array<double>, radius double, total long, first long,
        content struct<nodes: array<long>, copies: array<long>, values: {dict(nodes.dtypes)["vector"]}>"""
    return (
        assign_shards(rekeyed_nodes, ball_rows, overlap=1)
        .groupBy("shard")
        .applyInArrow(pack_ball, schema)
    )


def _aggregate_fully_linked_pairs(balls: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute the links of fully linked ball pairs from their totals, without comparing vectors."""
    symmetric_pairs = pairs.selectExpr(
        "stack(2, one, other, other, one) AS (own, partner)"
    )
    link_counts = symmetric_pairs.groupBy("own.ball").agg(
        F.sum("partner.total").alias("n_links")
    )
    node_links = balls.join(link_counts, "ball").selectExpr(
        "explode(content.nodes) AS node", "n_links", "first AS root"
    )
    return node_links.union(pairs.selectExpr("one.first", "0L", "other.first"))


def _verify_tiles(balls: DataFrame, pairs: DataFrame, threshold: float) -> DataFrame:
    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _compute_ball_links(_unpack_ball(ball), _unpack_ball(other), threshold)
                for ball, other in zip(*batch.columns)
            )

    # Pairs are small but expensive to verify, so set an explicit partition count to prevent AQE coalescing.
    n_partitions = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = pairs.selectExpr(
        "one.ball AS one_ball", "other.ball AS other_ball"
    ).repartition(n_partitions)
    for side in ("one", "other"):
        tiles = tiles.join(
            balls.selectExpr(f"ball AS {side}_ball", f"content AS {side}"),
            f"{side}_ball",
        )
    return limit_arrow_batch_size(tiles.select("one", "other")).mapInArrow(
        verify_batches, from_arrow_schema(LINKS)
    )


def _unpack_ball(content: pa.StructScalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    nodes, copies, values = (field.values for field in content.values())
    vectors = pa.FixedSizeListArray.from_arrays(values, len(values) // len(nodes))
    return (
        nodes.to_numpy(),
        copies.to_numpy(),
        to_scaled_matrix(pa.chunked_array([vectors])),
    )


def _compute_ball_links(
    ball: tuple[np.ndarray, ...], other: tuple[np.ndarray, ...], threshold: float
) -> pa.RecordBatch:
    """Compute the links between two balls, or within one. Nodes share one index range, with ``other`` first."""
    (ids, copies, vectors), (other_ids, other_copies, other_vectors) = ball, other
    all_ids = np.concatenate([other_ids, ids])
    columns = np.arange(len(other_ids))
    n_links = np.zeros(len(all_ids), np.int64)
    roots = np.arange(len(all_ids))
    for start in range(0, len(ids), STEP_ROWS):
        batch = np.arange(start, min(start + STEP_ROWS, len(ids)))
        linked = cosine_similarity_matrix(vectors[batch], other_vectors) >= threshold
        rows = len(other_ids) + batch
        if ids[0] == other_ids[0]:
            linked &= batch[:, None] < columns
        n_links[columns] += np.einsum("i,ij->j", copies[batch], linked)
        n_links[rows] += np.einsum("ij,j->i", linked, other_copies)
        # One link per row and per column merges nearly all components, leaving few other links to process.
        row_has_link = linked.any(axis=1)
        column_has_link = linked.any(axis=0)
        union_components(roots, rows[row_has_link], linked.argmax(axis=1)[row_has_link])
        union_components(
            roots,
            rows[linked.argmax(axis=0)[column_has_link]],
            columns[column_has_link],
        )
        sources, targets = np.nonzero(linked & (roots[rows, None] != roots[columns]))
        union_components(roots, rows[sources], targets)
    return pa.record_batch([all_ids, n_links, all_ids[roots]], schema=LINKS).filter(
        n_links > 0
    )
