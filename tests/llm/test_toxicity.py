"""Test toxicity scores against held-out labels and vectorized code against pure Python. The insults are made up."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from cardwright.llm import queries, toxicity
from cardwright.llm.subword_bags import SubwordModel, build_subword_bags
from cardwright.llm.toxicity import TrainingSettings, fit_toxicity, score_toxicity
from tests.builders import collect_by_key, collect_rows, stored_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered_values,
    prose,
    write_language_corpus,
)

TOXIC_WORDS = ["dunderwhelp", "gobshanker", "fopdoodler"]
SMALL_MODEL_SETTINGS = TrainingSettings(bits=14)


def make_text_with_word(seed, word):
    words = prose(seed, 60).split()
    for index in random.Random(seed).sample(range(60), 3):
        words[index] = word
    return " ".join(words)


def marks(spark, pairs):
    ids, values = ([pair[index] for pair in pairs] for index in range(2))
    return spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "toxic": pa.array(values, pa.int32())}
        )
    )


@pytest.fixture(scope="module")
def examples(spark):
    texts = [
        (
            prose(seed, 60)
            if seed % 5
            else make_text_with_word(seed, TOXIC_WORDS[seed % 3])
        )
        for seed in range(500)
    ]
    return spark.createDataFrame(documents(texts)), marks(
        spark, [(seed, int(seed % 5 == 0)) for seed in range(500)]
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_toxicity(*examples, settings=SMALL_MODEL_SETTINGS)


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    predictions = collect_by_key(
        queries.document_toxicity(spark, sample_dir),
        "doc_id",
        "held_out",
        "predicted",
        "score",
    )
    labels = stored_rows(sample_dir, "labels")
    outcomes = [
        (row["toxic"], predictions[row["doc_id"]][1])
        for row in labels
        if predictions[row["doc_id"]][0]
    ]
    assert np.mean([predicted for label, predicted in outcomes if label]) >= 0.8
    assert np.mean([predicted for label, predicted in outcomes if not label]) <= 0.03

    flipped_labels = pa.Table.from_pylist(
        [
            {**row, "toxic": row["toxic"] ^ predictions[row["doc_id"]][0]}
            for row in labels
        ]
    )
    docs = pa.Table.from_pylist(stored_rows(sample_dir, "documents")).select(
        ["doc_id", "text"]
    )
    rerun_df = queries.document_toxicity(
        spark, write_language_corpus(tmp_path, documents=docs, labels=flipped_labels)
    )
    assert (
        collect_by_key(rerun_df, "doc_id", "held_out", "predicted", "score")
        == predictions
    )


def test_flags_unseen_misspellings_but_not_clean_texts(spark, model):
    misspelled = [
        "dunderwhelps",
        "DUNDERWELP",
        "gobshankr",
        "g0bshanker",
        "fopdooodler",
    ]
    texts = [
        make_text_with_word(-seed, word)
        for seed, word in enumerate([*misspelled, "meadowlark", "quixotic"], 1)
    ]
    texts += [prose(-seed, 60) for seed in range(10, 110)]
    scored_df = score_toxicity(spark.createDataFrame(documents(texts)), model)
    assert collect_ordered_values(scored_df, "predicted") == [1] * 5 + [0] * 102


def test_text_embedding_is_mean_of_subword_vectors():
    def get_subwords(word):
        padded = f"<{word}>"
        return [
            padded[start : start + size]
            for size in (3, 4, 5)
            for start in range(len(padded) - size + 1)
        ] + [(word,)]

    texts = [text or "" for text in EDGE_CASE_TEXTS if "İ" not in (text or "")] + [
        prose(1, 500, "east")
    ]
    tokenized_texts = [
        re.findall(r"[0-9a-z\x80-\U0010ffff]+", text.lower()) for text in texts
    ]
    words = sorted({word for tokens in tokenized_texts for word in tokens})
    buckets_by_word = {
        word: build_subword_bags(pa.array([word]), 30).buckets.tolist()
        for word in words
    }
    for word, next_word in zip(words, words[1:]):
        assert len(buckets_by_word[word]) == len(get_subwords(word))
        assert len({*buckets_by_word[word]} & {*buckets_by_word[next_word]}) == len(
            {*get_subwords(word)} & {*get_subwords(next_word)}
        )

    vectors = np.random.default_rng(0).normal(size=(3, 1 << 10))
    buckets_per_text = (
        [bucket >> 20 for word in tokens for bucket in buckets_by_word[word]]
        for tokens in tokenized_texts
    )
    expected = [
        vectors[:, buckets].sum(axis=1) / max(len(buckets), 1)
        for buckets in buckets_per_text
    ]
    assert np.allclose(
        SubwordModel(vectors, None, None).embed(pa.array(texts)).T, expected, atol=1e-6
    )


def test_embedding_and_softmax_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    texts = pa.array([prose(seed, 9) for seed in range(6)])
    model = SubwordModel(
        rng.normal(size=(3, 16)), rng.normal(size=(2, 3)), rng.normal(size=2)
    )
    targets = np.eye(2)[:, [0, 1, 1, 0, 0, 0]]
    sample_weights = rng.random(6)

    def compute_loss():
        return -(sample_weights * targets * np.log(model.probabilities(texts))).sum()

    for parameter, gradient in zip(
        model,
        toxicity.compute_gradients(
            model, build_subword_bags(texts, 4), targets, sample_weights
        ),
    ):
        for index in np.ndindex(parameter.shape):
            base_loss = compute_loss()
            parameter[index] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )
            parameter[index] -= 1e-6


def test_sampling_respects_limits_and_ignores_duplicates_and_partitioning(
    spark, examples, model
):
    docs_df, labels_df = examples
    for settings, max_per_class in (
        (SMALL_MODEL_SETTINGS._replace(max_examples=30), 30),
        (SMALL_MODEL_SETTINGS._replace(max_bytes=4000), 11),
    ):
        sample, class_counts = toxicity._sample_examples(
            docs_df, labels_df, "doc_id", "text", "toxic", settings
        )
        assert class_counts.tolist() == [400, 100] and all(
            max_per_class - 3 <= n <= max_per_class
            for n in np.bincount(sample["label"])
        )
    refit_model = fit_toxicity(
        docs_df.union(docs_df).repartition(5),
        labels_df.union(labels_df),
        settings=SMALL_MODEL_SETTINGS,
    )
    assert all(
        np.array_equal(actual, expected) for actual, expected in zip(refit_model, model)
    )


def test_handles_edge_case_texts_threshold_ties_and_column_collisions(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 300_000),
        f"{prose(1, 100_000)} {'gobshanker ' * 6000}",
    ]
    docs_df = spark.createDataFrame(documents(texts)).withColumns(
        {"score": lit("old"), "fields": lit(7)}
    )
    rows = collect_rows(score_toxicity(docs_df, model).orderBy("doc_id"))
    assert [row["predicted"] for row in rows[:3] + rows[-2:]] == [0, 0, 0, 0, 1]
    assert (
        all(0 <= row["score"] <= 1 and row["fields"] == 7 for row in rows)
        and rows[0]["score"] == rows[1]["score"]
    )
    assert (
        score_toxicity(docs_df.where("doc_id = 0"), model, threshold=rows[0]["score"])
        .first()
        .predicted
        == 1
    )
    assert score_toxicity(docs_df.limit(0), model).isEmpty()


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([], 0.25),
        ([(0, None), (None, 1), (1, 7), (99, 1)], 0.25),
        ([(0, 0), (3, 0)], 0.125),
        ([(3, 0), (3, 1)], 0.5),
    ],
)
def test_scores_fall_back_to_smoothed_prior_when_a_class_is_missing(
    spark, pairs, expected
):
    docs_df = spark.createDataFrame(documents(EDGE_CASE_TEXTS))
    scores = collect_ordered_values(
        score_toxicity(
            docs_df,
            fit_toxicity(docs_df, marks(spark, pairs), settings=SMALL_MODEL_SETTINGS),
        ),
        "score",
    )
    assert scores == pytest.approx([expected] * len(EDGE_CASE_TEXTS))
