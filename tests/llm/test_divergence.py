"""Test the source divergence audit against its SQL and a pure-Python reference using dense term distributions."""

import random
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from cardwright.errors import ConfigurationError
from cardwright.llm import count_trees, divergence, queries
from tests.builders import collect_tuples
from tests.llm.samples import EDGE_CASE_TEXTS, documents, prose


def reference_audit(rows, min_documents, top):
    counts = defaultdict(Counter)
    doc_freqs = defaultdict(Counter)
    for lang, source, text in ([value or "" for value in row] for row in rows):
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        counts[lang, source].update(terms)
        doc_freqs[lang].update(set(terms))

    def compute_shares(lang, term_counts):
        vocabulary = [term for term, n in doc_freqs[lang].items() if n >= min_documents]
        mass = sum(term_counts[term] + 5 for term in vocabulary)
        return {
            term: 1 + 10**9 * (term_counts[term] + 5) // mass for term in vocabulary
        }

    result = set()
    for (lang, source), term_counts in counts.items():
        peers = {
            peer: peer_counts
            for (peer_lang, peer), peer_counts in counts.items()
            if peer_lang == lang
        }
        p, q = compute_shares(lang, term_counts), compute_shares(
            lang, sum(peers.values(), Counter())
        )
        peer_shares = {
            peer: compute_shares(lang, peer_counts)
            for peer, peer_counts in peers.items()
            if peer != source
        }
        distances = {
            peer: sum(abs(p[term] - shares[term]) for term in p)
            for peer, shares in peer_shares.items()
        }
        terms = {
            term: p[term] - q[term]
            for term in p
            if term_counts[term] and p[term] > q[term]
        }
        for part, values, limit in (("pair", distances, None), ("term", terms, top)):
            ranked = sorted(
                values.items(), key=lambda entry: (-entry[1], entry[0].encode())
            )[:limit]
            result |= {
                (lang, source, part, item, value, rank)
                for rank, (item, value) in enumerate(ranked, 1)
            }
    return result


def corpus(spark, rows):
    langs, sources, texts = (
        pa.array([row[i] for row in rows], pa.string()) for i in range(3)
    )
    return spark.createDataFrame(documents(texts, lang=langs, source=sources))


def test_audit_matches_sql_on_sample_corpus(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(queries.SOURCE_DIVERGENCE_SQL).to_arrow_table()
    actual_df = queries.source_divergence(spark, sample_dir)
    assert collect_tuples(actual_df) == {
        tuple(row.values()) for row in expected.to_pylist()
    }
    assert [dtype for _, dtype in actual_df.dtypes[-2:]] == ["bigint", "int"] and len(
        expected
    ) > 4000


@pytest.mark.parametrize(("segment_terms", "panel_sources"), [(64, 3), (2048, 24)])
def test_matches_reference_for_any_segment_and_panel_size(
    spark, monkeypatch, segment_terms, panel_sources
):
    monkeypatch.setattr(divergence, "BUFFER_ROWS", 500)
    rng = random.Random(1)
    sources = ["hot"] * 4 + ["", None, "é", "￿", "😀", "z", "Z"]
    rows = [
        *(
            (lang, rng.choice(sources), prose(seed, 40, lang))
            for seed in range(60)
            for lang in ("north", "east")
        ),
        *(
            (rng.choice([None, ""]), rng.choice(sources), text)
            for text in EDGE_CASE_TEXTS * 3
        ),
        *[
            ("north", "silent", "123 ..."),
            ("north", "twin", prose(1, 40)),
            ("north", "twin too", prose(1, 40)),
        ],
        *[
            ("rare", "a", "once"),
            ("rare", "b", None),
            ("lonely", "a", "word"),
            ("north", "long", prose(0, 300_000)),
        ],
    ]
    docs = (
        corpus(spark, rows)
        .withColumns({name: lit(1) for name in ("term", "n", "rank")})
        .repartition(3)
    )
    profiles = divergence.profile_sources(docs, min_documents=3)
    pairs = collect_tuples(
        divergence.compute_source_distances(profiles, segment_terms, panel_sources)
    )
    terms = collect_tuples(divergence.top_overrepresented_terms(profiles, top=7))
    actual = {
        (*row[:2], part, *row[2:])
        for part, report in (("pair", pairs), ("term", terms))
        for row in report
    }
    assert actual == reference_audit(rows, min_documents=3, top=7)
    assert ("rare", "a", "pair", "b", 0, 1) in actual


def test_results_are_exact_when_products_exceed_int64(spark):
    term_counts = {"a": [3 * 10**14 + 1, 7], "b": [10**13, 9 * 10**14]}
    totals = [sum(ns) for ns in zip(*term_counts.values())]
    masses = {name: sum(ns) + 10 for name, ns in term_counts.items()}
    count_rows = [
        ("x", name, f"t{i}", i, n, totals[i])
        for name, ns in term_counts.items()
        for i, n in enumerate(ns)
    ]
    source_rows = [
        ("x", name, 2, 2, mass, sum(totals) + 10) for name, mass in masses.items()
    ]
    profiles = divergence.TermProfiles(
        spark.createDataFrame(
            count_rows, ["lang", "source", "term", "term_id", "n", "lang_n"]
        ),
        spark.createDataFrame(
            source_rows, ["lang", "source", "n_sources", "n_terms", "mass", "lang_mass"]
        ),
        pseudo_count=5,
    )
    a, b, pooled = (
        [1 + 10**9 * (n + 5) // (sum(ns) + 10) for n in ns]
        for ns in (*term_counts.values(), totals)
    )
    distance = abs(a[0] - b[0]) + abs(a[1] - b[1])
    expected = {
        ("a", "b", distance),
        ("b", "a", distance),
        ("a", "t0", a[0] - pooled[0]),
        ("b", "t1", b[1] - pooled[1]),
    }
    assert (
        collect_tuples(divergence.audit_sources(profiles), "source", "item", "value")
        == expected
    )


def test_empty_corpus_returns_no_rows_and_invalid_config_raises(spark):
    profiles = divergence.profile_sources(corpus(spark, []))
    assert divergence.audit_sources(profiles).isEmpty()
    with pytest.raises(ConfigurationError):
        divergence.compute_source_distances(profiles, segment_terms=100)
    with pytest.raises(ConfigurationError):
        divergence.profile_sources(corpus(spark, []), pseudo_count=0)


def test_deduplicates_subtrees_and_computes_each_node_pair_cost_once():
    counts = np.array([[3, 0, 1, 1] * 256, [1, 0] * 256 + [0] * 512])
    trees = count_trees.build_trees(counts)
    evaluated_pairs = []

    def compute_cost(pairs, left, right):
        evaluated_pairs.extend(
            zip(trees.counts[left].tolist(), trees.counts[right].tolist())
        )
        return np.abs(trees.counts[left] - trees.counts[right])

    total = count_trees.sum_pair_costs(
        trees, np.array([0]), np.array([1]), compute_cost
    )
    assert total.tolist() == [np.abs(counts[0] - counts[1]).sum()]
    assert max(map(len, trees.levels)) <= 4 and len(trees.levels) == 10
    assert sorted(evaluated_pairs) == [(1, 0), (1, 1), (3, 0), (3, 1)]


@pytest.mark.parametrize("width", [1, 2, 256])
def test_tree_traversal_matches_sum_over_all_terms(width):
    counts = np.random.default_rng(width).poisson(
        [[0], [0.1], [0.1], [2], [50]], (5, width)
    )
    trees, (left_idx, right_idx) = count_trees.build_trees(counts), np.triu_indices(5)

    def compute_cost(pairs, left, right):
        return (pairs + 1) * trees.counts[left] + trees.counts[right] ** 2

    expected = (
        (np.arange(len(left_idx))[:, None] + 1) * counts[left_idx]
        + counts[right_idx] ** 2
    ).sum(axis=1)
    assert np.array_equal(
        count_trees.sum_pair_costs(trees, left_idx, right_idx, compute_cost), expected
    )
