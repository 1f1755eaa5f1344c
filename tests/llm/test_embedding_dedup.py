"""Tests for embedding deduplication against a brute-force all-pairs reference."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardwright.llm import (
    embedding_dedup,
    queries,
    vector_balls,
    vector_cores,
    vector_graph,
    vector_shards,
)
from cardwright.llm.embedding_dedup import GraphSettings, find_similar_vectors
from cardwright.llm.vector_shards import assign_shards, normalize_rows
from tests.brute_force import lowest_connected
from tests.builders import collect_by_key, collect_rows
from tests.llm.samples import embeddings, write_language_corpus


def make_test_embeddings(seed):
    """Generate random vectors, pairs on both sides of the threshold, a dense cluster, exact duplicates and a chain."""
    rng = np.random.default_rng(seed)
    random_vectors = normalize_rows(rng.normal(size=(900, 32)))
    neighbours = random_vectors[:300] + normalize_rows(
        rng.normal(size=(300, 32))
    ) * rng.uniform(0.05, 0.25, (300, 1))
    cluster = random_vectors[300] + rng.normal(size=(700, 32)) * 0.023
    angles = np.arange(0, 3, 0.15)[:, None]
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    return np.vstack(
        [random_vectors, neighbours, cluster, [cluster[0]] * 500, chain]
    ).astype(np.float32)


def true_links(vectors):
    unit_vectors = normalize_rows(vectors.astype(np.float64))
    return (unit_vectors @ unit_vectors.T >= 0.98) & ~np.eye(len(vectors), dtype=bool)


def test_small_shards_give_high_recall_without_false_positives(spark):
    vectors = make_test_embeddings(1)
    adjacency = true_links(vectors)
    result_df = find_similar_vectors(
        spark.createDataFrame(embeddings(vectors)),
        settings=GraphSettings(shard_rows=200),
    )
    actual = result_df.toArrow().sort_by("vec_id").to_pandas()

    assert (actual.n_links <= adjacency.sum(axis=1)).all()
    assert actual.n_links.sum() >= 0.99 * adjacency.sum()
    assert actual.n_links[:300].sum() >= 0.97 * adjacency[:300].sum() > 150
    assert actual.audited_recall.min() >= 0.99
    components = lowest_connected(
        [(n, n) for n in range(len(vectors))] + np.argwhere(np.triu(adjacency)).tolist()
    )
    assert all(
        components[vec_id] == components[root]
        for vec_id, root in enumerate(actual.component_id)
    )
    assert (
        np.mean(
            [
                components[vec_id] == root
                for vec_id, root in enumerate(actual.component_id)
            ]
        )
        >= 0.995
    )
    assert (actual.kept == (actual.vec_id == actual.component_id)).all()


def test_large_near_duplicate_cluster_is_counted_outside_the_graph(spark, monkeypatch):
    rng = np.random.default_rng(6)
    graph_sizes = []
    original_build = embedding_dedup._build
    monkeypatch.setattr(
        embedding_dedup,
        "_build",
        lambda *args: graph_sizes.append(args[0].count()) or original_build(*args),
    )
    cluster = rng.normal(size=32) + 0.02 * rng.normal(size=(30_000, 32))
    others = rng.normal(size=(200, 32))
    vectors = np.vstack([cluster, cluster[:10], others, others * 1.5 + 0.01])
    actual = (
        find_similar_vectors(spark.createDataFrame(embeddings(vectors)))
        .toArrow()
        .sort_by("vec_id")
        .to_pydict()
    )
    assert actual["n_links"] == [30_009] * 30_010 + [1] * 400
    assert actual["component_id"] == [0] * 30_010 + list(range(30_010, 30_210)) * 2
    assert graph_sizes == [400] and set(actual["audited_recall"]) == {1.0}


def test_links_of_adjacent_cores_and_boundary_points_match_reference(spark):
    rng, axes = np.random.default_rng(7), np.eye(16)
    centroids = np.array(
        [np.cos(angle) * axes[0] + np.sin(angle) * axes[1] for angle in (0, 0.27, 2)]
    )
    noise_scale = np.where(
        rng.random((1500, 1)) < 0.7, 0.015, rng.uniform(0.02, 0.09, (1500, 1))
    )
    vectors = (
        centroids[rng.integers(0, 3, 1500)] + noise_scale * rng.normal(size=(1500, 16))
    ).astype(np.float32)
    labels = np.arange(1500) % 2
    copy_counts = 1 + np.arange(1500) % 3
    columns = (
        "vec_id AS node",
        "bigint(label) AS shard",
        "embedding AS vector",
        "1 + vec_id % 3 AS copies",
    )
    nodes_df = spark.createDataFrame(embeddings(vectors, labels)).selectExpr(*columns)

    centres = vector_cores.find_core_centres(nodes_df.toArrow(), 50, 0.98)
    non_core_df, links_df = vector_cores.split_off_cores(
        nodes_df, centres, 0.98, shard_rows=60
    )
    in_core = ~np.isin(np.arange(1500), non_core_df.toArrow()["node"])
    adjacency = (
        true_links(vectors) & (labels[:, None] == labels) & (in_core[:, None] | in_core)
    )
    assert [len(shard_centres.cores) for shard_centres in centres.values()] == [
        3,
        3,
    ] and 800 < in_core.sum() < 1300
    expected = {
        node_id: count
        for node_id, count in enumerate((adjacency @ copy_counts).tolist())
        if count
    }
    assert (
        collect_by_key(links_df.groupBy("node").sum("n_links"), "node", "sum(n_links)")
        == expected
    )
    root_edges = [(row["node"], row["root"]) for row in collect_rows(links_df)]
    assert lowest_connected(root_edges) == lowest_connected(
        np.argwhere(np.triu(adjacency)).tolist()
    )


def test_handles_invalid_vectors_null_labels_and_threshold_boundary(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0, 0, 0],
        [1, None, 0],
        [1, float("nan"), 0],
        [1, float("inf"), 0],
    ]
    cases = [
        *(
            (vector, 0, (0, vec_id))
            for vec_id, vector in enumerate(invalid_vectors * 2)
        ),
        # The first two have a cosine similarity of exactly 49 / 50; the second and third fall just below it.
        *[
            ([7, 1, 0], 0, (1, 12)),
            ([7, 0, 1], 0, (1, 12)),
            ([7, -1.0001, 0], 0, (0, 14)),
        ],
        *[
            ([7, 1, 0], 1, (0, 15)),
            ([7, 1, 0], None, (0, 16)),
            ([7, 1, 0], None, (0, 17)),
            ([7, 1], 0, (0, 18)),
        ],
        *(
            (vector, 2, (3, 19))
            for vector in ([1, 1], [1, 1], [3e38, 3e38], [1e-44, 1e-44])
        ),
        ([-1, -1], 2, (0, 23)),
    ]
    vectors, labels, expected = zip(*cases)
    result_df = queries.near_duplicate_vectors(
        spark, write_language_corpus(tmp_path, embeddings=embeddings(vectors, labels))
    )
    assert collect_by_key(result_df, "vec_id", "n_links", "component_id") == dict(
        enumerate(expected)
    )


def test_handles_null_and_duplicate_keys_without_label_column(spark):
    table = embeddings(
        [[1, 0], [1, 0], [1, 0], [0, 1]], labels=[0, 1, None, 0], ids=[None, 4, 4, 4]
    )
    actual = collect_rows(
        find_similar_vectors(spark.createDataFrame(table), label=None).orderBy(
            "vec_id", "n_links"
        )
    )
    expected = [(None, 2, 4, False), (4, 0, 4, True), (4, 2, 4, True), (4, 2, 4, True)]
    assert [tuple(row.values())[:4] for row in actual] == expected


def test_low_audited_recall_triggers_graph_rebuild(spark, monkeypatch):
    # Untrained centroids with no shard overlap split many similar pairs across shards.
    monkeypatch.setattr(vector_shards, "K_MEANS_STEPS", 0)
    vectors = make_test_embeddings(2)[:1200]
    low_recall_settings = GraphSettings(shard_rows=200, overlap=1, degree=2, beam=2)
    df = spark.createDataFrame(embeddings(vectors))
    assert (
        find_similar_vectors(df, settings=low_recall_settings)
        .agg(F.sum("n_links"))
        .first()[0]
        >= 0.9 * true_links(vectors).sum()
    )


def assert_matches_reference(result_df, adjacency):
    actual = result_df.toArrow().sort_by("vec_id").to_pydict()
    components = lowest_connected(
        [(n, n) for n in range(len(adjacency))]
        + np.argwhere(np.triu(adjacency)).tolist()
    )
    assert actual["n_links"] == adjacency.sum(axis=1).tolist() and set(
        actual["audited_recall"]
    ) == {1.0}
    assert actual["component_id"] == [
        components[vec_id] for vec_id in range(len(adjacency))
    ]


def test_label_failing_recall_audit_falls_back_to_exact_comparison(spark, monkeypatch):
    monkeypatch.setattr(vector_shards, "K_MEANS_STEPS", 0)
    fallback_sizes = []
    original_link = embedding_dedup.link_exactly
    monkeypatch.setattr(
        embedding_dedup,
        "link_exactly",
        lambda *args: fallback_sizes.append(args[0].count()) or original_link(*args),
    )
    vectors = np.vstack([make_test_embeddings(2)[:1200], np.ones((2, 32)) * [[1], [2]]])
    labels = np.repeat([0, 1], [1200, 2])
    low_recall_settings = GraphSettings(
        shard_rows=200, overlap=1, degree=2, beam=2, rebuilds=0
    )
    result_df = find_similar_vectors(
        spark.createDataFrame(embeddings(vectors, labels)), settings=low_recall_settings
    )
    assert_matches_reference(
        result_df, true_links(vectors) & (labels[:, None] == labels)
    )
    assert fallback_sizes == [1200]


def test_loose_clusters_and_boundary_points_are_linked_exactly_outside_the_graph(
    spark, monkeypatch
):
    rng = np.random.default_rng(8)
    graph_sizes = []
    original_build = embedding_dedup._build
    monkeypatch.setattr(
        embedding_dedup,
        "_build",
        lambda *args: graph_sizes.append(args[0].count()) or original_build(*args),
    )
    centroids = np.array(
        [
            np.cos(angle) * np.eye(64)[0] + np.sin(angle) * np.eye(64)[1]
            for angle in (0, 0.4)
        ]
    )
    clusters = centroids[rng.integers(0, 2, 2400)] + 0.02 * rng.normal(size=(2400, 64))
    chain = clusters[0] + np.arange(1, 12)[:, None] * 0.15 * np.eye(64)[2]
    vectors = np.vstack(
        [clusters, clusters[:50], chain, rng.normal(size=(100, 64))]
    ).astype(np.float32)
    result_df = find_similar_vectors(
        spark.createDataFrame(embeddings(vectors)),
        settings=GraphSettings(shard_rows=200),
    )
    assert_matches_reference(result_df, true_links(vectors))
    assert len(graph_sizes) == 1 and 100 < graph_sizes[0] < 112


def test_balls_fully_in_or_out_of_range_skip_tile_verification(spark, monkeypatch):
    rng = np.random.default_rng(9)
    verify_calls = []
    original_verify = vector_balls._verify_tiles
    monkeypatch.setattr(
        vector_balls,
        "_verify_tiles",
        lambda *args: verify_calls.append(args[:2]) or original_verify(*args),
    )
    angles = np.append(rng.uniform(0, 1, 900), rng.uniform(2, 2.1, 100))
    vectors = np.stack([np.cos(angles), np.sin(angles)], axis=1).astype(np.float32)
    copy_counts = 1 + np.arange(1000) % 3
    columns = (
        "vec_id AS node",
        "0L AS shard",
        "embedding AS vector",
        "1 + vec_id % 3 AS copies",
        "true AS is_member",
    )
    links_df = vector_balls.link_exactly(
        spark.createDataFrame(embeddings(vectors)).selectExpr(*columns), 0.98, 60
    )

    adjacency = true_links(vectors)
    assert collect_by_key(
        links_df.groupBy("node").sum("n_links"), "node", "sum(n_links)"
    ) == dict(enumerate(adjacency @ copy_counts))
    assert set(
        lowest_connected(
            [(row["node"], row["root"]) for row in collect_rows(links_df)]
        ).values()
    ) == {0, 900}
    n_balls, n_tiles = (df.count() for df in verify_calls[0])
    assert n_tiles < 4 * n_balls < n_balls**2 / 8


def test_audited_recall_is_null_when_audit_finds_no_links(spark):
    assert (
        find_similar_vectors(spark.createDataFrame(embeddings(np.eye(3))))
        .first()
        .audited_recall
        is None
    )


def test_collinear_vectors_split_into_bounded_shards(spark):
    nodes_df = spark.range(600).selectExpr(
        "id AS node", "0L AS shard", "array(id + 1d, 2d * (id + 1)) AS vector"
    )
    assignments = assign_shards(nodes_df, shard_rows=100, overlap=2).toPandas()
    assert assignments.groupby("shard").size().max() <= 100
    assert sorted(assignments.node[assignments.shard == assignments.home]) == list(
        range(600)
    )


def test_dense_high_dimensional_cluster_splits_evenly_in_one_pass(spark, monkeypatch):
    rng = np.random.default_rng(5)
    split_calls = []
    original_split = vector_shards._split
    monkeypatch.setattr(
        vector_shards,
        "_split",
        lambda *args: split_calls.append(1) or original_split(*args),
    )
    cluster = rng.normal(size=512) + rng.normal(size=(1500, 512)) * rng.uniform(
        0.02, 0.12, (1500, 1)
    )
    nodes_df = spark.createDataFrame(embeddings(cluster)).selectExpr(
        "vec_id AS node", "0L AS shard", "embedding AS vector"
    )
    assert assign_shards(nodes_df, shard_rows=500, overlap=3).count() == 3 * 1500
    assert len(split_calls) == 1


def test_robust_prune_drops_edge_dominated_by_nearer_neighbour():
    angles = np.array([0.1, 0.2, -0.3])
    points = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    neighbours = vector_graph.robust_prune(
        points, np.array([[0, 1, 2]]), (2 - 2 * points[:, 0])[None], degree=3
    )
    assert neighbours.tolist() == [[0, 2, vector_graph.NO_NODE]]


def test_greedy_search_from_medoids_finds_nearest_neighbour_visiting_few_nodes():
    points, query_points = np.split(
        normalize_rows(np.random.default_rng(3).normal(size=(3200, 8))).astype(
            np.float32
        ),
        [3000],
    )
    edges = vector_graph.build_graph(points, degree=16, beam=16)
    entry_points = vector_graph.nearest_medoids(
        points, vector_graph.find_medoids(points), query_points
    )
    distances = vector_graph.greedy_search(
        points, edges, query_points, entry_points, beam=16
    )
    assert (
        np.mean(distances.argmin(axis=1) == (query_points @ points.T).argmax(axis=1))
        >= 0.97
    )
    assert np.isfinite(distances).mean() < 0.1


@pytest.mark.parametrize("sizes", [[1400] + [2] * 300, [100] * 20])
def test_build_graph_connects_points_within_dense_clusters(sizes):
    rng = np.random.default_rng(4)
    cluster_ids = rng.permutation(np.repeat(np.arange(len(sizes)), sizes))
    points = normalize_rows(
        rng.normal(size=(len(sizes), 64))[cluster_ids]
        + 0.1 * rng.normal(size=(2000, 64))
    )
    edges = vector_graph.build_graph(points.astype(np.float32), degree=16, beam=16)

    sources, slots = np.nonzero(
        (edges != vector_graph.NO_NODE) & (cluster_ids[edges] == cluster_ids[:, None])
    )
    roots = np.arange(len(points))
    vector_graph.union_components(roots, sources, edges[sources, slots])
    assert len(set(roots)) <= 1.01 * len(sizes)
