"""Link counting for large clusters of near-duplicates without pairwise comparison of their members.

Vectors within half the threshold angle of a centre form a *core*. By the triangle inequality, all pairs in a core are
linked, so one sum gives all their link counts in linear time. Only vectors within 1.5 times the threshold
angle of the centre can link to a member. These form the core's *rim* and are verified against all its members.

A looser cluster, a *cloud*, is also expensive for graph search, where following each member's links would visit every
shard of the cluster. Links among its members and to its rim are computed as tiles of balls (``vector_balls``).

Centres come from a bounded sample, which is enough to detect large clusters. The sample only determines the plan:
membership is evaluated for every vector, and vectors outside these clusters fall back to graph search.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cardwright.llm.batches import to_list_array, limit_arrow_batch_size
from cardwright.llm.vector_balls import LINKS, cosine_to_angle, link_exactly
from cardwright.llm.vector_graph import STEP_ROWS, cosine_similarity_matrix
from cardwright.llm.vector_shards import (
    iter_shards,
    normalize_rows,
    to_scaled_matrix,
    cogroup_in_blocks,
)
from cardwright.plans.basics import materialize

# Minimum number of sampled members per core. This bounds the number of cores by the sample size.
MIN_SAMPLED_MEMBERS = 4
# Tolerance well above the rounding error of a double-precision cosine.
_MARGIN = 1e-9
# A cloud's radius as a multiple of the angle to its farthest sampled member.
_CLOUD_RADIUS_FACTOR = 1.15


class Centres(NamedTuple):
    """The cores or clouds of one group: ascending ids, unit-length centres and angular radii."""

    cores: np.ndarray
    points: np.ndarray
    radii: np.ndarray


def find_core_centres(
    sample: pa.Table, min_members: float, threshold: float
) -> dict[int, Centres]:
    """Return the centres of cores with at least ``min_members`` sampled vectors, keyed by ``shard``."""

    def compute_radius(neighbours: np.ndarray, centre: np.ndarray) -> float | None:
        radius = cosine_to_angle(threshold) / 2
        return (
            radius
            if np.count_nonzero(_is_within_radius(neighbours @ centre, radius))
            >= _clamp_min_members(min_members)
            else None
        )

    return _find_dense_regions(
        sample, _clamp_min_members(min_members), threshold, compute_radius
    )


def find_cloud_centres(
    sample: pa.Table, min_members: float, threshold: float, shard_rows: int
) -> dict[int, Centres]:
    """Return the centres of clouds with at least ``min_members`` sampled vectors, keyed by ``shard``.

    A cloud is a set of vectors within twice the threshold angle that has at least one link per ``shard_rows`` pairs.
    """

    def compute_radius(neighbours: np.ndarray, centre: np.ndarray) -> float | None:
        n_links = np.count_nonzero(np.triu(neighbours @ neighbours.T >= threshold, 1))
        is_dense = n_links * shard_rows >= math.comb(len(neighbours), 2)
        return (
            min(
                _CLOUD_RADIUS_FACTOR * cosine_to_angle((neighbours @ centre).min()),
                math.pi,
            )
            if is_dense
            else None
        )

    return _find_dense_regions(
        sample,
        _clamp_min_members(min_members),
        math.cos(min(2 * cosine_to_angle(threshold), math.pi)),
        compute_radius,
    )


def _clamp_min_members(min_members: float) -> float:
    return max(min_members, MIN_SAMPLED_MEMBERS)


def _find_dense_regions(
    sample: pa.Table,
    min_members: float,
    min_cosine: float,
    compute_radius: Callable[[np.ndarray, np.ndarray], float | None],
) -> dict[int, Centres]:
    centres, n_cores = {}, 0
    for group, rows in iter_shards(sample.sort_by("node")):
        points = normalize_rows(to_scaled_matrix(rows["vector"]))
        regions = []
        adjacency = points @ points.T >= max(min_cosine, 0)
        while (sizes := adjacency.sum(axis=1)).max() >= min_members:
            is_neighbour = adjacency[sizes.argmax()].copy()
            centre = normalize_rows(points[is_neighbour].sum(axis=0, keepdims=True))[0]
            if radius := compute_radius(points[is_neighbour], centre):
                regions.append((centre, radius))
            adjacency[is_neighbour] = adjacency[:, is_neighbour] = False
        if regions:
            centres[group] = Centres(
                n_cores + np.arange(len(regions)), *map(np.array, zip(*regions))
            )
            n_cores += len(regions)
    return centres


def split_off_clouds(
    nodes: DataFrame, centres: Mapping[int, Centres], threshold: float, ball_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows outside all clouds and all links involving a cloud member, as in ``split_off_cores``."""
    assigned = materialize(_place(nodes, centres, threshold))
    members = assigned.dropna(subset="core").selectExpr(
        "node", "vector", "copies", "core shard", "true is_member"
    )
    rims = assigned.selectExpr("node", "vector", "copies", "explode(rims)", "false")
    links = link_exactly(members.union(rims), threshold, ball_rows)
    return assigned.where(col("core").isNull()).select(*nodes.columns), links


def split_off_cores(
    nodes: DataFrame, centres: Mapping[int, Centres], threshold: float, shard_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ``(node, shard, vector, copies)`` rows outside all cores and all links involving a core member.

    Links are ``(node, n_links, root)`` rows: a partial link count and a node in the same connected component.
    """
    assigned = materialize(_place(nodes, centres, threshold))
    members = assigned.dropna(subset="core").select("node", "vector", "copies", "core")
    n_parts = ceil(count("*") / shard_rows).alias("n_parts")
    totals = members.groupBy("core").agg(
        F.sum("copies").alias("total"), F.min("node").alias("root"), n_parts
    )
    totals = broadcast(materialize(totals))
    members = members.join(totals, "core")
    internal_links = members.select(
        "node", (col("total") - col("copies")).alias("n_links"), "root"
    )

    def with_shard_key(df: DataFrame) -> DataFrame:
        return df.select(
            "node", "vector", "copies", xxhash64("core", "part").alias("shard")
        )

    def verify_block(rim_nodes: pa.Table, core_nodes: pa.Table) -> pa.Table:
        return _compute_core_links(rim_nodes, core_nodes, threshold)

    rim = assigned.select(
        "node", "vector", "copies", explode("rims").alias("core")
    ).join(totals, "core")
    rim_nodes = with_shard_key(
        rim.withColumn("part", explode(sequence(lit(0), col("n_parts") - 1)))
    )
    core_nodes = with_shard_key(
        members.withColumn("part", pmod(xxhash64("node"), "n_parts"))
    )
    sizes = rim_nodes.groupBy("shard").agg(count("*").alias("size"))
    rim_links = cogroup_in_blocks(
        rim_nodes, core_nodes, sizes, verify_block, from_arrow_schema(LINKS).toDDL()
    )
    return assigned.where(col("core").isNull()).select(*nodes.columns), materialize(
        internal_links.unionByName(rim_links)
    )


def _place(
    nodes: DataFrame, centres: Mapping[int, Centres], threshold: float
) -> DataFrame:
    """Add each node's ``core``, if any, and its ``rims``. A core member only joins rims of cores with higher ids."""

    def assign_cores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards = batch["shard"].to_numpy()
            assignments = np.full(len(batch), -1)
            in_rim = np.zeros(
                (len(batch), sum(len(cores) for cores, _, _ in centres.values())), bool
            )
            for group, (cores, points, radii) in centres.items():
                if len(rows := np.flatnonzero(shards == group)):
                    cosines = (
                        normalize_rows(
                            to_scaled_matrix(
                                pa.chunked_array(batch["vector"].take(rows))
                            )
                        )
                        @ points.T
                    )
                    in_core = _is_within_radius(cosines, radii)
                    assignments[rows] = np.where(
                        in_core.any(axis=1), cores[in_core.argmax(axis=1)], -1
                    )
                    may_link = (
                        cosines
                        >= np.cos(
                            np.minimum(radii + cosine_to_angle(threshold), math.pi)
                        )
                        - _MARGIN
                    )
                    in_rim[np.ix_(rows, cores)] = may_link & (
                        assignments[rows, None] < cores
                    )
            rims = to_list_array(np.nonzero(in_rim)[1], in_rim.sum(axis=1))
            yield batch.append_column(
                "core", pa.array(assignments, mask=assignments < 0)
            ).append_column("rims", rims)

    schema = ", ".join(f"{name} {dtype}" for name, dtype in nodes.dtypes)
    return limit_arrow_batch_size(nodes).mapInArrow(
        assign_cores, f"{schema}, core long, rims array<long>"
    )


def _compute_core_links(
    rim_nodes: pa.Table, members: pa.Table, threshold: float
) -> pa.Table:
    """Compute links between a rim block and a core partition. All members are connected, so any can be the root."""
    if not len(rim_nodes) or not len(members):
        return LINKS.empty_table()
    vectors = to_scaled_matrix(members["vector"])
    copies = members["copies"].to_numpy()
    member_link_counts = np.zeros(len(members), np.int64)
    rim_link_counts = []
    for block in map(pa.table, rim_nodes.combine_chunks().to_batches(STEP_ROWS)):
        linked = (
            cosine_similarity_matrix(to_scaled_matrix(block["vector"]), vectors)
            >= threshold
        )
        member_link_counts += block["copies"].to_numpy() @ linked
        rim_link_counts.append(linked @ copies)
    ids = np.concatenate([members["node"].to_numpy(), rim_nodes["node"].to_numpy()])
    n_links = np.concatenate([member_link_counts, *rim_link_counts])
    return pa.table([ids, n_links, np.full(len(ids), ids[0])], schema=LINKS).filter(
        n_links > 0
    )


def _is_within_radius(cosines: np.ndarray, radii: np.ndarray | float) -> np.ndarray:
    return cosines >= np.cos(radii) + _MARGIN
