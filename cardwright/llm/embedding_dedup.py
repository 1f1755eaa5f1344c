"""Near-duplicate vector detection using range search over a robust-pruned flat graph.

1. Exact duplicates are collapsed into one node with a copy count. Near-duplicate clusters that would overflow a shard
   are linked exactly, using sums or tiled comparisons (``vector_cores``).
2. Each group of remaining nodes is partitioned into overlapping shards by clustering (``vector_shards``).
3. A graph is built per shard (``vector_graph``), and each node's adjacency lists are merged across its shards.
4. Each node runs a greedy search from the medoids of its nearest shard, then expands while it keeps finding vectors
   in range. If the merged graph crosses into another shard, the search continues there in the next pass.
5. A pair is linked only if its cosine similarity, computed in double precision, meets the threshold.
6. A sample of nodes is compared with all others to measure recall. If it is too low, the graph is rebuilt with larger
   settings for the failing labels, and those that still fail fall back to exact search (``vector_balls``).

Tasks emit link counts and spanning trees rather than pairs, so a dense cluster of any size is spread over many tasks
without losing links. If it is not tight enough to be a core, counting takes time proportional to the number of links.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_max,
    array_min,
    arrays_zip,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    flatten,
    get,
    inline,
    least,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cardwright.llm import vector_graph
from cardwright.llm.batches import to_list_array, limit_arrow_batch_size, row_indices
from cardwright.llm.groups import with_connected_components
from cardwright.llm.vector_balls import link_exactly
from cardwright.llm.vector_cores import (
    find_core_centres,
    find_cloud_centres,
    split_off_clouds,
    split_off_cores,
)
from cardwright.llm.vector_graph import NO_NODE, STEP_ROWS
from cardwright.llm.vector_shards import (
    assign_shards,
    iter_shards,
    normalize_rows,
    to_scaled_matrix,
    cogroup_in_blocks,
)
from cardwright.plans.basics import (
    join_skewed,
    materialize,
    materialize_with_metrics,
    union_all,
)
from cardwright.plans.numbering import assign_ids
from cardwright.plans.prefilters import build_prefilter

_ID, _IDS = pa.int64(), pa.list_(pa.int64())
_FINDINGS = pa.schema(
    {
        "node": _ID,
        "n_links": pa.int64(),
        "root": _ID,
        "next_shards": _IDS,
        "entries": _IDS,
    }
)


class GraphSettings(NamedTuple):
    """Graph parameters: maximum rows per shard, shards per node, node degree per shard, and search beam width.

    ``rebuilds`` is the number of retries with a larger graph before falling back to exact search, which costs more
    but guarantees full recall.
    """

    shard_rows: int = 2048
    overlap: int = 3
    degree: int = 16
    beam: int = 16
    rebuilds: int = 2

    @property
    def ball_rows(self) -> int:
        return 2 * self.shard_rows

    def widened(self) -> GraphSettings:
        return GraphSettings(
            2 * self.shard_rows, self.overlap + 1, 2 * self.degree, 2 * self.beam
        )


def find_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str | None = "label",
    settings: GraphSettings = GraphSettings(),
    audit_nodes: int = 1024,
    min_recall: float = 0.95,
) -> DataFrame:
    """Find near-duplicate vectors and return ``(key, n_links, component_id, kept, audited_recall)`` for every row.

    Two rows can be linked if they have the same non-null label, the same vector dimension, and a cosine similarity of
    at least ``threshold``. Without ``label``, all rows are compared. ``n_links`` counts the other directly linked
    rows, ``component_id`` is the minimum key in the connected component, and ``kept`` is true if the row has that key.

    ``audited_recall`` is the recall over the true links of ``audit_nodes`` distinct vectors, sampled by hash. It is the
    lower of the micro-average over links and the macro-average over vectors, or null if the sample has no links. It is
    never below ``min_recall``: labels for which no graph meets that target fall back to exact search.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked. Duplicate rows count
    as ordinary copies. A row with a null key is not kept and never supplies a component ID. Other columns are not
    read, and empty input produces empty output.
    """
    prepared_df = _prepare_vectors(vectors, key, vector, label)
    agg_exprs = (
        first("vector").alias("vector"),
        count("*").alias("copies"),
        F.min("key").alias("first"),
    )
    distinct_df = (
        prepared_df.where(col("content").isNotNull())
        .groupBy("content", "shard")
        .agg(*agg_exprs)
    )
    # Assigning IDs by hash gives the nodes a pseudo-random but deterministic order.
    nodes, max_node_id = assign_ids(distinct_df, "node", -1, ["content"])
    points = nodes.select("node", "shard", "vector", "copies")
    sample = points.where(col("node") < audit_nodes).toArrow()
    audit = _RecallAudit(
        _count_links_exactly(points, sample, threshold), audit_nodes, min_recall
    )

    resolved_links = []
    hot_cluster_size = len(sample) * settings.shard_rows / max(max_node_id + 1, 1)
    if core_centres := find_core_centres(sample, hot_cluster_size, threshold):
        points, links_df = split_off_cores(
            points, core_centres, threshold, settings.shard_rows
        )
        sample = points.where(col("node") < audit_nodes).toArrow()
        resolved_links.append(links_df)
    if cloud_centres := find_cloud_centres(
        sample, hot_cluster_size, threshold, settings.shard_rows
    ):
        points, links_df = split_off_clouds(
            points, cloud_centres, threshold, settings.ball_rows
        )
        resolved_links.append(links_df)
    results_df, recall = _link_until_recall_met(
        points, resolved_links, audit, threshold, settings
    )
    counts_df = results_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))

    components_df = with_connected_components(
        nodes.select("node", "content", "copies", "first"),
        results_df.select("node", "root"),
    )
    joined_df = join_skewed(
        prepared_df.select("key", "content"),
        components_df.join(counts_df, "node", "left"),
        "content",
        "left",
    )
    component_id = coalesce("group_first", "key")
    return joined_df.select(
        col("key").alias(key),
        (coalesce("n_links", lit(0)) + coalesce(col("copies") - 1, lit(0))).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        coalesce(col("key") == component_id, lit(False)).alias("kept"),
        lit(recall).cast("double").alias("audited_recall"),
    )


class _RecallAudit(NamedTuple):
    """Ground-truth ``(node, shard, n_true)`` for linked nodes among the first ``n_nodes``, and the target recall."""

    true_links: DataFrame
    n_nodes: int
    min_recall: float

    def judge(self, results_df: DataFrame) -> tuple[float | None, DataFrame]:
        """Return the overall recall and the shards (at most ``n_nodes``) that individually meet ``min_recall``.

        Recall is also averaged per node, so that one dense cluster cannot mask low recall on isolated pairs.
        """
        counts_df = (
            results_df.where(col("node") < self.n_nodes)
            .groupBy("node")
            .agg(F.sum("n_links").alias("n_links"))
        )
        n_found = coalesce("n_links", lit(0))
        n_true = col("n_true")
        recall = least(F.sum(n_found) / F.sum(n_true), avg(n_found / n_true))
        comparison_df, overall_recall = materialize_with_metrics(
            self.true_links.join(counts_df, "node", "left"), recall
        )
        passed_df = (
            comparison_df.groupBy("shard")
            .agg((recall >= self.min_recall).alias("passed"))
            .where("passed")
        )
        return overall_recall, broadcast(passed_df.select("shard"))


def _link_until_recall_met(
    points: DataFrame,
    resolved_links: list[DataFrame],
    audit: _RecallAudit,
    threshold: float,
    settings: GraphSettings,
) -> tuple[DataFrame, float | None]:
    """Return the union of ``resolved_links`` and the links found among ``points``, along with its recall.

    After a failed audit, every label that did not individually pass is retried, including unaudited labels.
    """
    current_settings = settings
    for _ in range(settings.rebuilds + 1):
        links_df = _search_graph(
            _build(points, threshold, current_settings), threshold, current_settings
        )
        recall, passed_df = audit.judge(
            results_df := union_all([*resolved_links, links_df])
        )
        if recall is None or recall >= audit.min_recall:
            return results_df, recall
        resolved_links = [
            *resolved_links,
            links_df.join(
                points.join(passed_df, "shard", "left_semi"), "node", "left_semi"
            ),
        ]
        points = materialize(points.join(passed_df, "shard", "left_anti"))
        current_settings = current_settings.widened()
    exact_links_df = link_exactly(
        points.withColumn("is_member", lit(True)), threshold, settings.ball_rows
    )
    results_df = union_all([*resolved_links, exact_links_df])
    return results_df, audit.judge(results_df)[0]


def _prepare_vectors(
    vectors: DataFrame, key: str, vector: str, label: str | None
) -> DataFrame:
    """Return ``(key, shard, vector, content)``, where ``content`` is a 128-bit hash, or null for unlinkable rows."""
    label_col = col(label) if label else lit(0)
    vector_col = col(vector)
    min_value = array_min(vector_col)
    max_value = array_max(vector_col)
    infinity = lit(float("inf")).cast("float")
    # NaN sorts above infinity, and array_contains returns null if there is no match and the array contains a null.
    is_finite = (
        (min_value > -infinity)
        & (max_value < infinity)
        & ~array_contains(vector_col, infinity)
    )
    can_link = label_col.isNotNull() & is_finite & ((min_value != 0) | (max_value != 0))
    content_hash = struct(
        *(
            xxhash64(lit(half), label_col, vector_col).alias(half)
            for half in ("high", "low")
        )
    )
    return vectors.select(
        col(key).alias("key"),
        xxhash64(label_col, size(vector_col)).alias("shard"),
        vector_col.alias("vector"),
        when(can_link, content_hash).alias("content"),
    )


def _similarity_lower_bound(threshold: float) -> float:
    """Return the cosine similarity at twice the distance implied by ``threshold``.

    This is a lower bound on the similarity of two vectors that are both in range of a third.
    """
    return 1 - 4 * (1 - threshold) - 1e-6


def _build(nodes: DataFrame, threshold: float, settings: GraphSettings) -> DataFrame:
    """Build the graph: one row per node with its ``shards``, its ``home`` shard and its merged ``neighbours``.

    ``exits`` holds one entry point for each home shard of the node or its close neighbours.
    """

    def build_shard(members: pa.Table) -> pa.Table:
        members = members.sort_by("node")
        ids = members["node"].to_numpy()
        home_shards = members["home"].to_numpy()
        points = normalize_rows(to_scaled_matrix(members["vector"])).astype(np.float32)
        edges = vector_graph.build_graph(points, settings.degree, settings.beam)
        is_close = np.stack(
            [np.einsum("ij,ij->i", points, points[dst]) for dst in edges.T], 1
        ) >= _similarity_lower_bound(threshold)
        close_src, close_dst = np.nonzero(
            _adjacency(np.where(is_close, edges, NO_NODE))
            | np.eye(len(ids), dtype=bool)
        )
        exits = pa.StructArray.from_arrays(
            [home_shards[close_dst], ids[close_dst]], ["shard", "entry"]
        )
        return pa.table(
            {
                **{name: members[name] for name in ("node", "shard", "home")},
                "neighbours": to_list_array(
                    ids[edges[edges != NO_NODE]], (edges != NO_NODE).sum(axis=1)
                ),
                "exits": to_list_array(exits, np.bincount(close_src)),
            }
        )

    def merge_arrays(name: str) -> Column:
        return sort_array(array_distinct(flatten(collect_list(name)))).alias(name)

    members = assign_shards(
        nodes.select("node", "shard", "vector"), settings.shard_rows, settings.overlap
    )
    schema = "node long, shard long, home long, neighbours array<long>, exits array<struct<shard: long, entry: long>>"
    # A node's adjacency lists are rarely in the same partition, so shuffle before any partial aggregation.
    adjacency_df = (
        members.groupBy("shard").applyInArrow(build_shard, schema).repartition("node")
    )
    agg_exprs = merge_arrays("neighbours"), merge_arrays("exits")
    merged_df = adjacency_df.groupBy("node", "home").agg(
        collect_list("shard").alias("shards"), *agg_exprs
    )
    one_exit_per_shard = F.filter(
        "exits", lambda edge, i: ~edge["shard"].eqNullSafe(get("exits", i - 1)["shard"])
    )
    return materialize(
        merged_df.withColumn("exits", one_exit_per_shard).join(
            nodes.select("node", "vector", "copies"), "node"
        )
    )


def _search_graph(
    graph_df: DataFrame, threshold: float, settings: GraphSettings
) -> DataFrame:
    """Search each node's home shard, then follow cross-shard edges until they reach no unvisited shards."""

    def search(queries: pa.Table, members: pa.Table) -> pa.Table:
        return _search_shard(queries, members.sort_by("node"), threshold, settings.beam)

    def search_home_shard(members: pa.Table) -> pa.Table:
        home_nodes = members.filter(pc.equal(members["shard"], members["home"]))
        if not len(home_nodes):
            return _FINDINGS.empty_table()
        return search(home_nodes.append_column("entry", home_nodes["node"]), members)

    schema = from_arrow_schema(_FINDINGS).toDDL()
    sharded_df = graph_df.withColumn("shard", explode("shards")).drop("shards")
    results = [
        materialize(sharded_df.groupBy("shard").applyInArrow(search_home_shard, schema))
    ]
    visited = [graph_df.select("node", col("home").alias("shard"))]
    while True:
        next_hops_df = results[-1].select(
            "node", inline(arrays_zip("next_shards", "entries")).alias("shard", "entry")
        )
        frontier_df = next_hops_df.groupBy("node", "shard").agg(
            F.min("entry").alias("entry")
        )
        visited.append(
            frontier_df := materialize(
                frontier_df.join(union_all(visited), ["node", "shard"], "left_anti")
            )
        )
        if frontier_df.isEmpty():
            return union_all(results)
        queries_df = graph_df.select("node", "vector", "copies").transform(
            build_prefilter(frontier_df.select("node"))
        )
        sizes_df = frontier_df.groupBy("shard").agg(count("*").alias("size"))
        members_df = sharded_df.transform(build_prefilter(sizes_df.select("shard")))
        results.append(
            materialize(
                cogroup_in_blocks(
                    frontier_df.join(queries_df, "node"),
                    members_df,
                    sizes_df,
                    search,
                    schema,
                )
            )
        )


def _search_shard(
    queries: pa.Table, members: pa.Table, threshold: float, beam: int
) -> pa.Table:
    """Search one shard and return link counts, spanning tree roots and next hops for matching queries and members.

    Each pair is counted once for both endpoints: when the lower-ID node finds the other in the latter's home shard.
    """
    ids = members["node"].to_numpy()
    query_ids = queries["node"].to_numpy()
    shard = members["shard"][0].as_py()
    vectors = to_scaled_matrix(members["vector"])
    query_vectors = to_scaled_matrix(queries["vector"])
    points, query_points = (
        normalize_rows(matrix).astype(np.float32) for matrix in (vectors, query_vectors)
    )
    edges = _local_edges(ids, members["neighbours"].combine_chunks())
    adjacency = _adjacency(edges)
    exits = _CrossShardEdges(members["exits"].combine_chunks(), shard)
    medoids = vector_graph.nearest_medoids(
        points, vector_graph.find_medoids(points), query_points
    )
    entry_points = np.column_stack(
        [medoids, np.searchsorted(ids, queries["entry"].to_numpy())]
    )

    # Members and queries share one index space, with members first.
    all_ids = np.concatenate([ids, query_ids])
    copies = np.concatenate(
        [members["copies"].to_numpy(), queries["copies"].to_numpy()]
    )
    n_links = np.zeros(len(all_ids), np.int64)
    roots = np.arange(len(all_ids))
    next_hops = []
    is_home_shard = members["home"].to_numpy() == shard
    for start in range(0, len(query_vectors), STEP_ROWS):
        batch = slice(start, start + STEP_ROWS)
        visited = np.isfinite(
            vector_graph.greedy_search(
                points, edges, query_points[batch], entry_points[batch], beam
            )
        )
        in_range = (
            vector_graph.expand_range(
                vectors,
                adjacency,
                query_vectors[batch],
                visited,
                _similarity_lower_bound(threshold),
            )
            >= threshold
        )
        query_idx, member_idx = np.nonzero(
            in_range & is_home_shard & (query_ids[batch, None] < ids)
        )
        query_idx += len(ids) + start
        np.add.at(n_links, query_idx, copies[member_idx])
        np.add.at(n_links, member_idx, copies[query_idx])
        vector_graph.union_components(roots, query_idx, member_idx)
        next_hops.append(exits.open_to(in_range))

    n_next_hops, next_shards, entries = map(
        np.concatenate, zip(*next_hops, strict=True)
    )
    n_next_hops = np.concatenate([np.zeros(len(ids), np.int64), n_next_hops])
    columns = [
        all_ids,
        n_links,
        all_ids[roots],
        to_list_array(next_shards, n_next_hops),
        to_list_array(entries, n_next_hops),
    ]
    return pa.table(columns, schema=_FINDINGS).filter((n_links > 0) | (n_next_hops > 0))


class _CrossShardEdges:
    """A shard's outgoing edges, grouped by destination shard."""

    def __init__(self, exits: pa.ListArray, shard: int):
        shards, entries = (field.to_numpy() for field in exits.flatten().flatten())
        order = np.argsort(shards, kind="stable")
        order = order[shards[order] != shard]
        self._owners = row_indices(exits.value_lengths().to_numpy())[order]
        self._entries = entries[order]
        self._shards, self._firsts = np.unique(shards[order], return_index=True)

    def open_to(
        self, in_range: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a ragged array of the shards reachable from each query's matches, with an entry point for each."""
        edge_numbers = in_range[:, self._owners] * np.arange(
            1, len(self._owners) + 1, dtype=np.int32
        )
        selected = np.maximum.reduceat(edge_numbers, self._firsts, axis=1)
        query_idx, shard_idx = np.nonzero(selected)
        return (
            np.count_nonzero(selected, axis=1),
            self._shards[shard_idx],
            self._entries[selected[query_idx, shard_idx] - 1],
        )


def _local_edges(ids: np.ndarray, neighbours: pa.ListArray) -> np.ndarray:
    """Return the edges of the merged graph that have both endpoints in ``ids``, which must be sorted."""
    src_idx = row_indices(neighbours.value_lengths().to_numpy())
    dst_ids = neighbours.flatten().to_numpy()
    is_local = np.isin(dst_ids, ids)
    return vector_graph.to_padded_adjacency(
        src_idx[is_local], np.searchsorted(ids, dst_ids[is_local]), len(ids)
    )


def _adjacency(edges: np.ndarray) -> np.ndarray:
    """Build a symmetric adjacency matrix, so that nodes without incoming edges are still reachable."""
    adjacency = np.zeros((len(edges), len(edges)), bool)
    adjacency[np.nonzero(edges != NO_NODE)[0], edges[edges != NO_NODE]] = True
    return adjacency | adjacency.T


def _count_links_exactly(
    nodes: DataFrame, sample: pa.Table, threshold: float
) -> DataFrame:
    """Return ``(node, shard, n_true)`` for sampled nodes that have links, using blockwise brute-force comparison."""
    queries_by_shard = {
        shard: (rows["node"].to_numpy(), to_scaled_matrix(rows["vector"]))
        for shard, rows in iter_shards(sample)
    }
    shards = sample.sort_by("node")["shard"].to_numpy()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(shards), np.int64)
        for batch in batches:
            for shard, rows in iter_shards(
                pa.table(batch).filter(np.isin(batch["shard"], list(queries_by_shard)))
            ):
                for block in map(pa.table, rows.to_batches(STEP_ROWS)):
                    query_ids, query_vectors = queries_by_shard[shard]
                    in_range = (
                        vector_graph.cosine_similarity_matrix(
                            query_vectors, to_scaled_matrix(block["vector"])
                        )
                        >= threshold
                    )
                    is_linked = in_range & (
                        query_ids[:, None] != block["node"].to_numpy()
                    )
                    totals[query_ids] += is_linked @ block["copies"].to_numpy()
        yield pa.record_batch(
            {
                "node": np.flatnonzero(totals),
                "shard": shards[totals > 0],
                "n": totals[totals > 0],
            }
        )

    partial_counts_df = limit_arrow_batch_size(nodes).mapInArrow(
        count_partition, "node long, shard long, n long"
    )
    return materialize(
        partial_counts_df.groupBy("node", "shard").agg(F.sum("n").alias("n_true"))
    )
