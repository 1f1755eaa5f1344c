"""Test the base quality rules against a pure-Python reference and the likelihood ratio against held-out labels."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from cardwright.llm import quality, queries
from cardwright.llm.corpus import read_table, get_trusted_documents
from cardwright.llm.ngram_counts import mix_hashes
from tests.builders import collect_by_key, stored_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered_values,
    labels,
    prose,
    write_language_corpus,
)

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def base_measures(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text)), len(words) < 50 or 2 * len(
        repeated_positions
    ) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_base_metrics_match_python_reference(spark, sample_dir, tmp_path):
    rng = random.Random(1)
    unique_words = [f"w{i}" for i in range(50)]
    fragments = [
        "a",
        "b",
        "A",
        "é😀",
        "#",
        "<|",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\u00a0",
        "\x1c",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(0, 300))) for _ in range(300)),
        *(
            " ".join(words)
            for words in (
                unique_words,
                unique_words[1:],
                unique_words + ["x"] * 50,
                unique_words + ["x"] * 51,
            )
        ),
        *(row["text"] for row in stored_rows(sample_dir, "documents")),
        prose(1, 300_000),
    ]
    corpus_dir = write_language_corpus(
        tmp_path, documents=documents(texts), labels=labels({1: None})
    )
    actual = collect_by_key(
        queries.document_quality(spark, corpus_dir), "doc_id", *BASE_COLUMNS, "kept"
    )
    # With no trusted documents, only the base rules determine whether a document is kept.
    expected = map(base_measures, (text or "" for text in texts))
    assert actual == {
        doc_id: (*metrics, not metrics[-1]) for doc_id, metrics in enumerate(expected)
    }


def test_predictions_match_held_out_labels(spark, sample_dir):
    docs_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = quality.fit_quality(
        get_trusted_documents(docs_df, labels_df.where("doc_id % 2 = 0")), docs_df
    )
    held_out_df = docs_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id")
    scored_df = quality.score_quality(held_out_df, model).where("NOT base_failed")
    assert set(collect_by_key(scored_df, "doc_id", "quality", "kept").values()) == {
        (0, False),
        (1, True),
    }


def test_score_is_mean_log_ratio_of_multinomials(spark):
    trusted_df, corpus_df = (
        spark.createDataFrame(documents(texts)) for texts in (["a b"], ["a b", "a!"])
    )
    model = quality.fit_quality(trusted_df, corpus_df, pseudo_count=1)
    # After scaling to the three trusted n-grams, the corpus count is 1 for "a" and 0.5 for each other n-gram.
    shared, trusted_only, raw_only = np.log([2 / 2, 2 / 1.5, 1 / 1.5])
    expected = [(shared + 2 * trusted_only) / 3, (shared + 2 * raw_only) / 3]
    assert collect_ordered_values(
        quality.score_quality(corpus_df, model), "log_ratio"
    ) == pytest.approx(expected)


def test_corpus_log_ratios_match_python_reference(spark, sample_dir):
    def get_ngram_buckets(text):
        tokens = re.findall(
            rb"[0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff \t-\r]+", text.encode()
        )
        hashes = list(map(xxhash.xxh64_intdigest, tokens))
        bigrams = np.array(
            [(3 * first + second) % 2**64 for first, second in zip(hashes, hashes[1:])],
            np.uint64,
        )
        return [value >> 48 for value in hashes + mix_hashes(bigrams).tolist()]

    buckets_by_doc = {
        row["doc_id"]: get_ngram_buckets(row["text"])
        for row in stored_rows(sample_dir, "documents")
    }
    trusted_ids = [
        row["doc_id"]
        for row in stored_rows(sample_dir, "labels")
        if row["quality"] == 1
    ]
    trusted_counts, raw_counts = (
        Counter(bucket for doc_id in doc_ids for bucket in buckets_by_doc[doc_id])
        for doc_ids in (trusted_ids, buckets_by_doc)
    )
    scale = trusted_counts.total() / raw_counts.total()
    log_ratios = {
        bucket: np.log((trusted_counts[bucket] + 5) / (n * scale + 5))
        for bucket, n in raw_counts.items()
    }
    expected = {
        doc_id: sum(map(log_ratios.get, buckets)) / max(len(buckets), 1)
        for doc_id, buckets in buckets_by_doc.items()
    }
    assert collect_by_key(
        queries.document_quality(spark, sample_dir), "doc_id", "log_ratio"
    ) == pytest.approx(expected)


@pytest.mark.parametrize("is_spam", [True, False])
def test_heavily_duplicated_document_is_kept_only_if_equally_trusted(spark, is_spam):
    good_texts = [prose(seed, 120) for seed in range(400)]
    duplicate_text = prose("copied", 120, "south" if is_spam else "north")
    junk_texts = [prose(-seed, 120).replace(" ", "$$$ ") for seed in range(1, 41)]
    corpus_df = spark.createDataFrame(
        documents([*good_texts, *[duplicate_text] * 220, *junk_texts])
    )
    trusted_df = corpus_df.where(
        f"doc_id % 2 = 0 AND doc_id < {400 if is_spam else 620}"
    )
    model = quality.fit_quality(trusted_df, corpus_df)

    assert (
        collect_ordered_values(quality.score_quality(corpus_df, model), "kept")
        == [True] * 400 + [not is_spam] * 220 + [False] * 40
    )
    repartitioned_model = quality.fit_quality(
        trusted_df.repartition(3), corpus_df.repartition(5)
    )
    assert np.array_equal(repartitioned_model.log_ratios, model.log_ratios)


def test_score_threshold_is_inclusive(spark):
    docs_df = spark.createDataFrame(documents([prose(1, 64)]))
    models = (
        quality.QualityModel(np.full(16, ratio), bits=4)
        for ratio in (-0.5, -0.5 - 2**-30)
    )
    assert [quality.score_quality(docs_df, model).first().kept for model in models] == [
        True,
        False,
    ]
