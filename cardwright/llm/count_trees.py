"""Hash-consed segment trees over term ids, and a simultaneous traversal that computes pairwise costs.

A leaf is a count, and an internal node is a pair of child nodes. Nodes are deduplicated across all trees, so
identical ranges of counts share one node wherever they occur. Two trees are traversed level by level, merging
duplicate node pairs so that each pair is expanded and evaluated only once, however often it occurs.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The id of the all-zero node on every level.
EMPTY = 0


class CountTrees(NamedTuple):
    """The root of each tree, the two children of each node from the top level down, and the count of each leaf."""

    roots: np.ndarray
    levels: list[np.ndarray]
    counts: np.ndarray


def build_trees(counts: np.ndarray) -> CountTrees:
    """Build one tree per row of a count matrix. The matrix width must be a power of two."""
    leaves, nodes = _intern(counts)
    levels, n_child_nodes = [], len(leaves)
    while nodes.shape[1] > 1:
        distinct_pairs, nodes = _intern(nodes[:, 0::2] * n_child_nodes + nodes[:, 1::2])
        levels.append(np.column_stack(np.divmod(distinct_pairs, n_child_nodes)))
        n_child_nodes = len(distinct_pairs)
    return CountTrees(nodes[:, 0], levels[::-1], leaves)


def sum_pair_costs(
    trees: CountTrees,
    left_indices: np.ndarray,
    right_indices: np.ndarray,
    cost_fn: Callable[..., np.ndarray],
) -> np.ndarray:
    """For each pair of trees, sum ``cost_fn(pair, left_leaf, right_leaf)`` over the terms that are non-zero in either.

    ``cost_fn`` is vectorized, and evaluates each distinct leaf pair once per pair of trees.
    """
    pairs = np.arange(len(left_indices))
    left = trees.roots[left_indices]
    right = trees.roots[right_indices]
    occurrences = np.ones(len(left_indices), np.int64)
    for children in trees.levels:
        n_child_nodes = int(children.max()) + 1
        pair_keys = (
            pairs[:, None] * n_child_nodes + children[left]
        ) * n_child_nodes + children[right]
        non_empty = (children[left] != EMPTY) | (children[right] != EMPTY)
        encoded = pa.array(pair_keys[non_empty]).dictionary_encode()
        occurrences = np.bincount(
            encoded.indices.to_numpy(), np.repeat(occurrences, non_empty.sum(axis=1))
        ).astype(np.int64)
        pairs, node_pairs = np.divmod(encoded.dictionary.to_numpy(), n_child_nodes**2)
        left, right = np.divmod(node_pairs, n_child_nodes)
    totals = np.zeros(len(left_indices), np.int64)
    np.add.at(
        totals,
        pairs,
        np.where(
            (left != EMPTY) | (right != EMPTY),
            occurrences * cost_fn(pairs, left, right),
            0,
        ),
    )
    return totals


def _intern(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``keys``, returning the distinct values (zero always first) and each key's index into them."""
    encoded = pa.array(np.append(EMPTY, keys)).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()[1:].astype(
        np.int64
    ).reshape(keys.shape)
