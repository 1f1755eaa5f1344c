"""Test SimHash fingerprints, edges and connected components against brute-force pairwise comparison."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from cardwright.llm import queries, simhash
from tests.brute_force import lowest_connected
from tests.builders import collect_by_key, collect_rows, stored_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, prose, write_language_corpus


def fingerprint(text):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & (1 << bit)) > len(hashes)
    )


def find_pairs_within_hamming_distance(fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.uint64)
    return np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    ).tolist()


def test_fingerprints_and_components_match_brute_force(spark, sample_dir, tmp_path):
    words = prose(1, 4000).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *["TWO   words", "É a b", "é a b", prose(2, 300_000)],
        *(" ".join(words[start : start + 3000]) for start in range(0, 1000, 10)),
        *[prose(3, 80)] * 500,
        *(row["text"] for row in stored_rows(sample_dir, "documents")),
    ]
    ids = random.Random(1).sample(range(-1000, 10_000), len(texts))
    fingerprints = list(map(fingerprint, texts))
    components = lowest_connected(
        [
            (ids[a], ids[b])
            for a, b in find_pairs_within_hamming_distance(fingerprints, 2)
        ]
    )

    result_df = queries.near_duplicate_documents(
        spark, write_language_corpus(tmp_path, documents=documents(texts, ids))
    )
    actual = collect_by_key(result_df, "doc_id", "fingerprint", "component_id")
    assert actual == {
        doc_id: (f"{value:016x}", components[doc_id])
        for doc_id, value in zip(ids, fingerprints)
    }
    assert len(set(components.values())) < len(set(fingerprints)) - 20


@pytest.mark.parametrize(("max_distance", "list_rows"), [(2, 10_000), (2, 3), (4, 20)])
def test_splitting_large_buckets_emits_each_pair_exactly_once(
    spark, max_distance, list_rows
):
    rng = random.Random(2)
    centers = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))]
    perturbed = {
        rng.choice(centers) ^ sum(1 << bit for bit in rng.sample(range(64), n % 4))
        for n in range(900)
    }
    skewed = {centers[2] ^ (i << 20) for i in range(600)}
    fingerprints = np.array(sorted(perturbed | skewed), np.uint64)

    signed = fingerprints.view(np.int64).tolist()
    expected = [
        (signed[a], signed[b])
        for a, b in find_pairs_within_hamming_distance(fingerprints, max_distance)
        if signed[a] < signed[b]
    ]
    edges_df = simhash.link_fingerprints(
        spark.createDataFrame(pa.table({"fingerprint": signed})),
        max_distance,
        list_rows,
    )
    assert sorted(
        (row["low"], row["high"]) for row in collect_rows(edges_df)
    ) == sorted(expected)


def test_keeps_one_row_per_component_with_null_or_duplicate_keys(spark):
    first, second, third, fourth = (prose(seed, 60) for seed in range(4))
    rows = [
        (5, first),
        (5, first),
        (7, first.upper()),
        (5, second),
        (None, second),
        (None, third),
        (None, third),
    ]
    rows += [(9, None), (8, ""), (7, fourth)]
    ids, texts = zip(*rows)
    deduplicated_rows = collect_rows(
        simhash.drop_near_duplicates(spark.createDataFrame(documents(texts, ids)))
    )
    expected = [(5, first), (5, second), (None, third), (8, ""), (7, fourth)]
    assert sorted(
        ((row["doc_id"], row["text"]) for row in deduplicated_rows), key=str
    ) == sorted(expected, key=str)
