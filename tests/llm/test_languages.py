"""Tests for language identification on held-out documents and mixed-language texts with known proportions."""

import random
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from cardwright.errors import ConfigurationError
from cardwright.llm import languages, queries
from tests.builders import collect_by_key, collect_rows, stored_rows
from tests.llm.samples import documents, prose, write_language_corpus

LANGUAGE_NAMES = ["east", "north", "south"]


@pytest.fixture(scope="module")
def model(spark):
    texts = [prose(seed, 200, lang) for seed in range(20) for lang in LANGUAGE_NAMES]
    table = documents(
        [*texts, "123", None, "unlabelled"],
        lang=[*LANGUAGE_NAMES * 20, "digits", "nothing", None],
    )
    return languages.fit_languages(spark.createDataFrame(table))


def run_language_identification(spark, model, texts):
    return collect_rows(
        languages.identify_languages(
            spark.createDataFrame(documents(texts)), model
        ).orderBy("doc_id")
    )


def test_identifies_languages_of_held_out_sample_documents(spark, sample_dir):
    expected = {
        row["doc_id"]: row["lang"] for row in stored_rows(sample_dir, "documents")
    }
    actual = collect_by_key(
        queries.document_languages(spark, sample_dir),
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
    )

    held_out_ids = [
        doc_id for doc_id in expected if zlib.crc32(str(doc_id).encode()) % 3 == 1
    ]
    assert [doc_id for doc_id in expected if actual[doc_id][0]] == held_out_ids
    assert (
        np.mean([actual[doc_id][1] == expected[doc_id] for doc_id in held_out_ids])
        > 0.98
    )
    assert all(0 <= score <= 1 for _, _, score in actual.values())


def test_held_out_documents_do_not_leak_into_training(spark, tmp_path):
    labels = [
        "leak" if zlib.crc32(str(doc_id).encode()) % 3 == 1 else "north"
        for doc_id in range(30)
    ]
    texts = [
        prose(doc_id, 50, "south" if label == "leak" else label)
        for doc_id, label in enumerate(labels)
    ]
    result_df = queries.document_languages(
        spark, write_language_corpus(tmp_path, documents=documents(texts, lang=labels))
    )
    assert set(collect_by_key(result_df, "doc_id", "lang_pred").values()) == {"north"}


def test_estimates_languages_and_proportions_of_mixed_texts(spark, model):
    mixtures = [
        {"north": 300_000},
        {"north": 700, "south": 300},
        {"east": 200, "north": 300, "south": 500},
        {"east": 90, "south": 10},
    ]
    texts = [
        " ".join(prose(99, n, lang) for lang, n in mixture.items())
        for mixture in mixtures
    ]
    for mixture, row in zip(
        mixtures, run_language_identification(spark, model, texts), strict=True
    ):
        proportions = {lang: n / sum(mixture.values()) for lang, n in mixture.items()}
        assert dict(row["proportions"]) == pytest.approx(proportions, abs=0.02)
        assert (row["lang_pred"], row["accepted"]) == (
            max(proportions, key=proportions.get),
            True,
        )
        assert row["score"] == pytest.approx(max(proportions.values()), abs=0.02)


def test_single_foreign_word_does_not_add_a_language(spark, model):
    (row,) = run_language_identification(
        spark, model, [f"{prose(5, 500)} {prose(5, 1, 'east')}"]
    )
    assert dict(row["proportions"]) == {"north": 1.0}


def test_expectation_maximisation_matches_grid_search():
    rng = np.random.default_rng(1)
    words = languages.WordLikelihoods(
        rng.random((2, 60)) ** 6, rng.integers(1, 5, 60), np.array([60])
    )
    grid = np.linspace(0, 1, 1001)
    grid_log_likelihoods = (
        np.log(np.stack([grid, 1 - grid], axis=1) @ words.likelihoods) @ words.uses
    )

    proportions, log_likelihood = languages.estimate_proportions(
        words, np.ones((2, 1), bool)
    )
    assert proportions[0, 0] == pytest.approx(
        grid[grid_log_likelihoods.argmax()], abs=0.005
    )
    assert log_likelihood[0] == pytest.approx(grid_log_likelihoods.max(), abs=0.01)


def test_language_selection_agrees_with_exhaustive_subset_search(model):
    rng = random.Random(3)
    word_counts = [0, 0, 1, 2, 4, 9, 150]
    texts = [
        " ".join(prose(seed, rng.choice(word_counts), lang) for lang in LANGUAGE_NAMES)
        + " or"
        for seed in range(300)
    ]
    words, _ = languages._compute_word_likelihoods(pa.array(texts), model)
    penalties = 8 + 0.02 * words.totals()
    subsets = np.array(list(product([False, True], repeat=3))[1:])
    log_likelihoods = [
        languages.estimate_proportions(words, np.tile(subset[:, None], len(texts)))[1]
        for subset in subsets
    ]
    best_subsets = subsets[
        (log_likelihoods - np.outer(subsets.sum(axis=1), penalties)).argmax(axis=0)
    ]
    assert (
        np.mean(
            ((languages.select_languages(words, penalties) > 0).T == best_subsets).all(
                axis=1
            )
        )
        >= 0.97
    )
    assert set(best_subsets.sum(axis=1)) == {1, 2, 3}


def test_reports_whether_proportions_converged(spark, model, monkeypatch):
    texts = [f"{prose(1, 300)} {prose(1, 100, 'south')}", prose(2, 50), None]
    assert [
        row["converged"] for row in run_language_identification(spark, model, texts)
    ] == [True] * 3
    monkeypatch.setattr(languages, "MAX_STEPS", 0)
    assert [
        row["converged"] for row in run_language_identification(spark, model, texts[:1])
    ] == [False]


def test_texts_without_letters_are_undetermined_and_unknown_scripts_are_rejected(
    spark, model
):
    *non_alphabetic_rows, unknown_row = run_language_identification(
        spark,
        model,
        [None, "", "12 + 3 = 15", "😀 — ½ \u0301", "日本語 のテキスト ไทย"],
    )
    assert model.languages == LANGUAGE_NAMES
    assert {
        (row["lang_pred"], row["score"], row["accepted"]) for row in non_alphabetic_rows
    } == {("und", 0.0, False)}
    assert (
        unknown_row["lang_pred"] in LANGUAGE_NAMES
        and unknown_row["score"] < 0.1
        and not unknown_row["accepted"]
    )


def test_ties_break_alphabetically_and_unlabelled_model_accepts_text_with_letters(
    spark,
):
    def fit_model(labels):
        return languages.fit_languages(
            spark.createDataFrame(
                documents(["abc"] * 2, lang=pa.array(labels, pa.string()))
            )
        )

    (tie_row,), (unlabelled_row,) = (
        run_language_identification(spark, fit_model(labels), ["abc"])
        for labels in (["b", "a"], [None, None])
    )
    assert (tie_row["lang_pred"], tie_row["score"]) == ("a", 0.5)
    assert (unlabelled_row["lang_pred"], unlabelled_row["accepted"]) == ("und", True)


def test_exceeding_max_languages_raises_instead_of_truncating(spark):
    docs_df = spark.range(3, numPartitions=3).selectExpr("'abc' AS text", "id AS lang")
    with pytest.raises(ConfigurationError):
        languages.fit_languages(docs_df, max_languages=2)
