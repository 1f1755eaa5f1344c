"""Vectorized construction and search of the robust-pruned proximity graph for one shard.

Based on Subramanya et al., "DiskANN" (2019), with batch insertion as in Manohar et al.,
"ParlayANN" (2024). Points have unit length, distances are squared Euclidean, and a graph is a matrix with one row of
neighbours per point, padded with ``NO_NODE``.
"""

from __future__ import annotations

import math

import numpy as np

NO_NODE = -1
# An edge is pruned if an already selected neighbour is closer to its target by this factor.
ALPHA = 1.2
POINTS_PER_MEDOID = 32
NUM_ENTRY_POINTS = 4
# Number of points processed per vectorized operation.
STEP_ROWS = 256
# Single precision can't order distances below this, so they count as equal and don't prune each other.
_MIN_DISTANCE = 1e-6
_SHORT_STEP = 0.25


def find_medoids(points: np.ndarray) -> np.ndarray:
    """Return the medoids of small clusters seeded by farthest-point sampling.

    All edges of a point in a dense cluster stay inside that cluster, so searches from a single medoid would get stuck.
    """
    clusters = np.zeros(len(points), np.int64)
    similarity = np.full(len(points), -np.inf)
    for cluster in range(math.ceil(len(points) / POINTS_PER_MEDOID)):
        seed_similarity = points @ points[similarity.argmin()]
        clusters[seed_similarity > similarity] = cluster
        similarity = np.maximum(similarity, seed_similarity)
    is_member = np.unique(clusters)[:, None] == clusters
    return np.where(is_member, is_member @ points @ points.T, -np.inf).argmax(axis=1)


def nearest_medoids(
    points: np.ndarray, medoids: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Return the medoids nearest to each query, for use as search entry points."""
    return medoids[
        _top_k_indices(_pairwise_distances(queries, points[medoids]), NUM_ENTRY_POINTS)
    ]


def build_graph(points: np.ndarray, degree: int, beam: int) -> np.ndarray:
    """Link each point to a pruned subset of the points visited when searching for it, and add reverse edges."""
    edges = np.full((len(points), degree), NO_NODE)
    medoids = find_medoids(points)
    insertion_order = np.append(medoids, np.delete(np.arange(len(points)), medoids))
    for start in range(0, len(insertion_order), STEP_ROWS):
        batch = insertion_order[start : start + STEP_ROWS]
        distances = greedy_search(
            points,
            edges,
            points[batch],
            nearest_medoids(points, medoids, points[batch]),
            beam,
        )
        # Points in this batch have no incoming edges yet, so the search can't reach them. Compare them directly.
        distances[:, batch] = _pairwise_distances(points[batch], points[batch])
        distances[np.arange(len(batch)), batch] = np.inf
        candidates = _top_k_indices(distances, 2 * beam)
        edges[batch] = robust_prune(
            points,
            candidates,
            np.take_along_axis(distances, candidates, axis=1),
            degree,
        )
        _add_reverse_edges(points, edges, batch)
    return edges


def greedy_search(
    points: np.ndarray,
    edges: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Run a beam search and return each query's distance to the visited points, with infinity for the rest.

    Each step expands the nearest unexpanded point among the ``beam`` nearest visited. A hop that is short relative
    to the remaining distance is only taken if it is the best one; otherwise one dense cluster would fill the beam.
    """
    # The extra column is a sentinel indexed by ``NO_NODE``, and always counts as visited.
    visited_distances = np.full((len(queries), len(points) + 1), np.inf, np.float32)
    visited_distances[:, NO_NODE] = 0
    active = np.arange(len(queries))
    candidates = entry_points
    expanded = None
    beam_ids = np.full((len(queries), beam), NO_NODE)
    distances = np.full((len(queries), beam), np.inf, np.float32)
    while len(active):
        rows, columns = np.nonzero(
            np.isinf(visited_distances[active[:, None], candidates])
        )
        query_ids = active[rows]
        point_ids = candidates[rows, columns]
        new_distances = np.full(candidates.shape, np.inf, np.float32)
        new_points = points[point_ids]
        visited_distances[query_ids, point_ids] = new_distances[rows, columns] = (
            query_distances
        ) = _paired_distances(queries[query_ids], new_points)
        if expanded is not None:
            is_short = (
                _paired_distances(points[expanded[rows]], new_points)
                < _SHORT_STEP * query_distances
            )
            is_skipped = is_short & (
                query_distances
                > np.minimum(
                    new_distances.min(axis=1), visited_distances[active, expanded]
                )[rows]
            )
            new_distances[rows[is_skipped], columns[is_skipped]] = np.inf

        distances = np.hstack([distances, new_distances])
        nearest = _top_k_indices(distances, beam)
        beam_ids = np.take_along_axis(
            np.hstack(
                [beam_ids, np.where(np.isinf(new_distances), NO_NODE, candidates)]
            ),
            nearest,
            axis=1,
        )
        distances = np.take_along_axis(distances, nearest, axis=1)

        # An expanded point keeps its slot in the beam, but its id is replaced with ``NO_NODE``.
        has_unexpanded = (beam_ids != NO_NODE).any(axis=1)
        active = active[has_unexpanded]
        beam_ids = beam_ids[has_unexpanded]
        distances = distances[has_unexpanded]
        next_slots = np.arange(len(active)), (beam_ids != NO_NODE).argmax(axis=1)
        expanded, beam_ids[next_slots] = beam_ids[next_slots], NO_NODE
        candidates = edges[expanded]
    return visited_distances[:, :NO_NODE]


def robust_prune(
    points: np.ndarray, candidates: np.ndarray, distances: np.ndarray, degree: int
) -> np.ndarray:
    """Select up to ``degree`` neighbours from each row of candidates, which must be sorted by ascending distance.

    Repeatedly select the nearest remaining candidate and prune those it occludes under the ``ALPHA`` rule.
    """
    vectors = points[candidates]
    rows = np.arange(len(candidates))
    is_eligible = np.isfinite(distances)
    # A candidate is pruned if its similarity to a selected neighbour exceeds this threshold.
    prune_threshold = np.where(
        distances > ALPHA**2 * _MIN_DISTANCE, 1 - distances / (2 * ALPHA**2), np.inf
    )
    keep_mask = vectors @ vectors.transpose(0, 2, 1) <= prune_threshold[:, None, :]
    selected = np.full((len(candidates), degree), NO_NODE)
    for slot in range(degree):
        nearest = is_eligible.argmax(axis=1)
        selected[:, slot] = np.where(
            is_eligible[rows, nearest], candidates[rows, nearest], NO_NODE
        )
        is_eligible[rows, nearest] = False
        is_eligible &= keep_mask[rows, nearest]
    return selected


def expand_range(
    vectors: np.ndarray,
    adjacency: np.ndarray,
    queries: np.ndarray,
    seed_mask: np.ndarray,
    min_cosine: float,
) -> np.ndarray:
    """Return each query's double-precision cosine similarity to the vectors it reaches, with ``-inf`` for the rest.

    Starting from ``seed_mask``, a breadth-first search expands every vector whose similarity is at least
    ``min_cosine`` until the frontier is empty. The number of results is therefore unbounded.
    """
    cosines = np.full(seed_mask.shape, -np.inf)
    frontier = seed_mask
    while frontier.any():
        rows = np.flatnonzero(frontier.any(axis=1))
        columns = np.flatnonzero(frontier.any(axis=0))
        block = np.ix_(rows, columns)
        cosines[block] = np.where(
            frontier[block],
            cosine_similarity_matrix(queries[rows], vectors[columns]),
            cosines[block],
        )
        in_range = frontier & (cosines >= min_cosine)
        to_expand = in_range.any(axis=0)
        frontier = (
            in_range[:, to_expand].astype(np.float32)
            @ adjacency[to_expand].astype(np.float32)
            > 0
        ) & np.isinf(cosines)
    return cosines


def cosine_similarity_matrix(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return (
        queries
        @ vectors.T
        / np.sqrt(np.outer((queries**2).sum(axis=1), (vectors**2).sum(axis=1)))
    )


def union_components(
    roots: np.ndarray, sources: np.ndarray, targets: np.ndarray
) -> None:
    """Apply union-find to the given edges in place. ``roots`` maps each point to the lowest index in its component."""
    while len(sources):
        low = np.minimum(roots[sources], roots[targets])
        high = np.maximum(roots[sources], roots[targets])
        np.minimum.at(roots, high, low)
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
        unmerged = roots[sources] != roots[targets]
        sources = sources[unmerged]
        targets = targets[unmerged]


def _add_reverse_edges(
    points: np.ndarray, edges: np.ndarray, batch: np.ndarray
) -> None:
    """Add edges from a batch's new neighbours back to the batch, then re-prune their adjacency lists."""
    degree, batch_edges = edges.shape[1], edges[batch]
    neighbours, inverse = np.unique(
        batch_edges[batch_edges != NO_NODE], return_inverse=True
    )
    existing = edges[neighbours]
    sources = batch[np.nonzero(batch_edges != NO_NODE)[0]]
    pairs = np.sort(
        np.concatenate(
            [
                np.nonzero(existing != NO_NODE)[0] << 32
                | existing[existing != NO_NODE],
                inverse << 32 | sources,
            ]
        )
    )
    rows, targets = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 1 << 32)
    all_candidates = to_padded_adjacency(rows, targets, len(neighbours))
    for start in range(0, len(neighbours), STEP_ROWS):
        point_ids = neighbours[start : start + STEP_ROWS]
        candidates = all_candidates[start : start + STEP_ROWS]
        distances = np.full(candidates.shape, np.inf, np.float32)
        distances[candidates != NO_NODE] = _paired_distances(
            points[point_ids[np.nonzero(candidates != NO_NODE)[0]]],
            points[candidates[candidates != NO_NODE]],
        )
        nearest = np.arange(len(point_ids))[:, None], _top_k_indices(
            distances, 2 * degree
        )
        edges[point_ids] = robust_prune(
            points, candidates[nearest], distances[nearest], degree
        )


def to_padded_adjacency(
    rows: np.ndarray, targets: np.ndarray, n_rows: int
) -> np.ndarray:
    """Convert an edge list, which must be sorted by row, to adjacency lists padded with ``NO_NODE``."""
    slots = np.arange(len(rows)) - np.searchsorted(rows, rows)
    edges = np.full((n_rows, slots.max(initial=0) + 1), NO_NODE)
    edges[rows, slots] = targets
    return edges


def _top_k_indices(distances: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` smallest distances, nearest first, breaking ties by column.

    Positive floats sort like their bit patterns, and an integer sort is several times faster than a stable argsort.
    """
    keys = distances.astype(np.float32).view(np.int32).astype(
        np.int64
    ) << 32 | np.arange(distances.shape[1])
    if distances.shape[1] > 4 * k:
        keys = np.partition(keys, k, axis=1)[:, :k]
    return np.sort(keys, axis=1)[:, :k] & 0xFFFFFFFF


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (2 - 2 * left @ right.T).clip(_MIN_DISTANCE)


def _paired_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (2 - 2 * np.einsum("ij,ij->i", left, right)).clip(_MIN_DISTANCE)
