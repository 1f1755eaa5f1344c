"""Partition groups of vectors into overlapping shards that each fit in one task.

Oversized shards are split recursively with k-means until all are within the size limit. Centroids are joined to
their shard, so no codebook is collected or broadcast, and skewed groups are salted into blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from cardwright.llm.ngram_counts import mix_hashes
from cardwright.plans.basics import join_skewed, materialize

# Approximate sample size for fitting a shard's centroids. All vectors in the shard are then assigned to them.
SAMPLE_ROWS = 8192
MAX_CENTRES = 256
K_MEANS_STEPS = 8
# Maximum vectors per assignment or search call, and the minimum that justifies the overhead of a separate call.
BLOCK_ROWS = 4096
MIN_BLOCK_ROWS = 64
# Tie-breaker smaller than any real similarity difference. Spreads same-direction vectors across identical centroids.
_JITTER = 1e-12


def to_scaled_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix, scaling each row by a power of two so squares can't overflow."""
    matrix = (
        vectors.combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(vectors), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def iter_shards(rows: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    shards = rows["shard"].to_numpy()
    return (
        (shard, rows.filter(shards == shard)) for shard in np.unique(shards).tolist()
    )


def assign_shards(nodes: DataFrame, shard_rows: int, overlap: int) -> DataFrame:
    """Assign each ``(node, shard, vector)`` row to up to ``overlap`` shards of at most ``shard_rows`` rows.

    Rows from different input shards are never mixed. Adds a ``home`` column with the node's primary shard: the
    assigned shard with the nearest centroid. Other columns are passed through.
    """
    assignments = with_vectors = nodes.withColumns(
        {"similarity": lit(1.0), "home": col("shard")}
    )
    similarity_window = Window.partitionBy("node").orderBy(desc("similarity"), "shard")
    rank_columns = {
        "rank": row_number().over(similarity_window),
        "home": first("shard").over(similarity_window),
    }
    while True:
        oversized = materialize(
            assignments.groupBy("shard")
            .agg(count("*").alias("size"))
            .where(col("size") > shard_rows)
        )
        if oversized.isEmpty():
            return with_vectors.drop("similarity")
        within_limit = join_skewed(
            assignments.select("node", "shard", "similarity"),
            oversized,
            "shard",
            "left_anti",
        )
        candidates = within_limit.unionByName(
            _split(with_vectors, oversized, shard_rows, overlap)
        )
        assignments = materialize(
            candidates.withColumns(rank_columns)
            .where(col("rank") <= overlap)
            .drop("rank")
        )
        with_vectors = assignments.join(nodes.drop("shard"), "node")


def cogroup_in_blocks(
    probe_df: DataFrame,
    lookup_df: DataFrame,
    sizes: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    min_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """For each shard in ``sizes``, apply ``func`` to each block of its probe rows and all of its lookup rows.

    ``sizes`` holds the ``probe_df`` row count per shard. ``lookup_df`` is replicated to every block, so it must have
    few rows per shard. Blocks shrink towards ``min_rows`` until a shard has one block per shuffle partition.
    """
    n_partitions = int(probe_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_blocks = ceil(
        greatest(
            col("size") / BLOCK_ROWS, least(col("size") / min_rows, lit(n_partitions))
        )
    )
    salted = join_skewed(probe_df, sizes, "shard").withColumn(
        "block", pmod(xxhash64("node"), n_blocks)
    )
    replicated = join_skewed(lookup_df, sizes, "shard").withColumn(
        "block", explode(sequence(lit(0), n_blocks - 1))
    )
    # Both sides may derive from the same DataFrame, so re-alias the columns to avoid ambiguous references.
    left, right = (
        df.toDF(*df.columns).groupBy("shard", "block") for df in (salted, replicated)
    )
    return left.cogroup(right).applyInArrow(func, schema)


def _split(
    placed: DataFrame, crowded: DataFrame, shard_rows: int, overlap: int
) -> DataFrame:
    """Split oversized shards, returning ``(node, shard, similarity)`` for up to ``overlap`` nearest children per row."""

    def get_effective_overlap(n_centroids: int) -> int:
        return min(overlap, max(n_centroids // 2, 1))

    def fit_centroids(sample: pa.Table) -> pa.Table:
        # Cluster sizes are uneven, so target half of the shard capacity.
        target_clusters = math.ceil(
            2 * overlap * sample["size"][0].as_py() / shard_rows
        )
        points = normalize_rows(to_scaled_matrix(sample.sort_by("node")["vector"]))
        centroids = _k_means(
            points, min(target_clusters, max(MAX_CENTRES, 2 * overlap), len(points))
        )
        # A centroid in a dense region is close to every vector there. To balance the clusters, rank centroids by the
        # margin over a per-centroid threshold: the similarity reached by its proportional share of the sample.
        thresholds = np.quantile(
            points @ centroids.T,
            1 - get_effective_overlap(len(centroids)) / len(centroids),
            axis=0,
        )
        return pa.table(
            {
                "shard": sample["shard"][:1],
                "centres": [centroids.ravel()],
                "handicaps": [thresholds],
            }
        )

    def assign_to_centroids(rows: pa.Table, codebook: pa.Table) -> pa.Table:
        nodes = rows["node"].to_numpy()
        points = normalize_rows(to_scaled_matrix(rows["vector"]))
        centroids, thresholds = (
            codebook[name][0].values.to_numpy() for name in ("centres", "handicaps")
        )
        seeds = mix_hashes((nodes ^ codebook["shard"][0].as_py()).view(np.uint64))
        noise = (
            mix_hashes(seeds[:, None] + np.arange(len(thresholds), dtype=np.uint64))
            / 2**64
        )
        similarity = points @ centroids.reshape(len(thresholds), -1).T + _JITTER * noise
        nearest = np.argsort(thresholds - similarity, axis=1)[
            :, : get_effective_overlap(len(thresholds))
        ]
        return pa.table(
            {
                "node": nodes.repeat(nearest.shape[1]),
                "parent": pa.repeat(codebook["shard"][0], nearest.size),
                "centre": nearest.ravel(),
                "similarity": np.take_along_axis(similarity, nearest, axis=1).ravel(),
            }
        )

    rows = placed.select("node", "shard", "vector")
    sample = join_skewed(rows, crowded, "shard").where(
        pmod(xxhash64("node", "shard"), "size") < SAMPLE_ROWS
    )
    codebooks = sample.groupBy("shard").applyInArrow(
        fit_centroids, "shard long, centres array<double>, handicaps array<double>"
    )
    schema = "node long, parent long, centre long, similarity double"
    assigned = cogroup_in_blocks(
        rows, codebooks, crowded, assign_to_centroids, schema, MIN_BLOCK_ROWS
    )
    return assigned.select(
        "node", xxhash64("parent", "centre").alias("shard"), "similarity"
    )


def _k_means(points: np.ndarray, k: int) -> np.ndarray:
    """Run spherical k-means, initialized from evenly spaced rows. Empty clusters keep their previous centroid."""
    centroids = points[np.arange(k) * len(points) // k]
    for _ in range(K_MEANS_STEPS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, (points @ centroids.T).argmax(axis=1), points)
        update_mask = np.linalg.norm(sums, axis=1) > 0
        centroids[update_mask] = normalize_rows(sums[update_mask])
    return centroids
