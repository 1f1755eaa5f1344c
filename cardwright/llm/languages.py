"""Language identification with support for multilingual documents.

Each word is modelled as coming from one language, with a likelihood computed from its hashed character n-grams.
Expectation-maximisation (EM) estimates the language proportions, and a language is selected for a document only if it
improves the likelihood by more than a penalty (based on Lui, Lau and Baldwin, "Automatic Detection and Language
Identification of Multilingual Documents", 2014). Training shuffles only count tables, and prediction needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cardwright.llm.batches import (
    SLICE_BYTES,
    reduce_rows,
    remaining_in_row,
    row_indices,
    split_runs,
    text_of,
    with_computed_columns,
)
from cardwright.llm.ngram_counts import hash_to_bucket, count_buckets, mix_hashes

UNDETERMINED = "und"
MAX_ORDER = 4
# Interpolation weight of the all-language background distribution in each language's n-gram probabilities.
SMOOTHING = 0.01
# Prevents a single word, such as a name, from ruling out a language.
LIKELIHOOD_FLOOR = 1e-6
TOLERANCE = 1e-3
MAX_STEPS = 100

# ASCII digits, punctuation and whitespace separate words.
_LETTER_BYTES = bytes(byte >= 0x80 or chr(byte).isalpha() for byte in range(256))


class LanguageModel(NamedTuple):
    """Sorted language names and each language's log-probabilities over ``2 ** bits`` n-gram buckets."""

    languages: list[str]
    log_probabilities: np.ndarray
    bits: int


def fit_languages(
    docs_df: DataFrame,
    text: str = "text",
    label: str = "lang",
    bits: int = 17,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a model from n-gram counts over the full text of each labelled row. Duplicate rows are counted each time.

    Rows with a null label or no letters are ignored; if none remain, the model has no languages. The model takes
    0.5 MB per language at 17 bits. Raises ``ConfigurationError`` if there are more than ``max_languages`` labels.
    """

    def count_ngrams(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray]]:
        for language in batch["label"].unique():
            texts = batch["text"].filter(pc.equal(batch["label"], language))
            vocabulary, word_ids = split_runs(texts, _LETTER_BYTES).numbered()
            word_counts = np.bincount(word_ids)
            counts = sum(
                np.bincount(buckets, np.repeat(word_counts, n), 1 << bits)
                for buckets, n in _ngram_buckets(vocabulary, bits)
            )
            if counts.any():
                yield language.as_py(), counts

    labelled_df = docs_df.select(
        text_of(text).alias("text"), col(label).cast("string").alias("label")
    ).dropna()
    totals = count_buckets(labelled_df, count_ngrams, bits, max_languages)
    counts = np.array(list(totals.values())).reshape(len(totals), 1 << bits)
    lang_probs = counts / counts.sum(axis=1, keepdims=True)
    background_probs = (lang_probs.sum(axis=0) + 1 / (1 << bits)) / (len(totals) + 1)
    return LanguageModel(
        list(totals),
        np.log((1 - SMOOTHING) * lang_probs + SMOOTHING * background_probs).astype(
            np.float32
        ),
        bits,
    )


def identify_languages(
    docs_df: DataFrame,
    model: LanguageModel,
    text: str = "text",
    penalty: float = 8.0,
    penalty_per_word: float = 0.02,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``proportions``, ``converged`` and ``accepted``, scoring each full text separately.

    ``proportions`` maps each selected language to its share of the words. Each language after the first must improve
    the log-likelihood by more than ``penalty`` plus ``penalty_per_word`` per word. ``lang_pred`` is the language with
    the largest share, with ties broken by name. Coverage is the fraction of words that are more likely under some
    language than under uniformly random n-grams, and a text is ``accepted`` if it reaches ``min_coverage``. ``score``
    is the product of the largest share, the posterior probability that those words are in that language, and the
    coverage. ``converged`` is false in the rare case that shares still change by more than ``TOLERANCE`` after
    ``MAX_STEPS`` iterations.

    Texts that are null or have no letters are labelled ``und``, score 0 and are rejected. A model with no languages
    labels every text ``und``, but accepts those with letters as it has no basis to reject them. All rows, including
    duplicates, and other columns are preserved; columns with an output column's name are overwritten. Empty input
    produces empty output.
    """
    lang_names = np.array([*model.languages, UNDETERMINED], object)

    def predict_batch(texts: pa.Array):
        words, coverage = _compute_word_likelihoods(texts, model)
        has_letters = words.lengths > 0
        shares = np.zeros((len(model.languages), len(texts)))
        main_lang = np.full(len(texts), -1)
        confidence = np.zeros(len(texts))
        converged = np.ones(len(texts), bool)
        if model.languages and has_letters.any():
            words = words.of(has_letters)
            shares[:, has_letters] = selected_shares = select_languages(
                words, penalty + penalty_per_word * words.totals()
            )
            main_lang[has_letters], confidence[has_letters], converged[has_letters] = (
                _main_language(words, selected_shares)
            )
        doc_idx, lang_idx = np.nonzero(shares.T)
        offsets = np.searchsorted(doc_idx, np.arange(len(texts) + 1)).astype(np.int32)
        proportions = pa.MapArray.from_arrays(
            offsets,
            pa.array(lang_names[lang_idx], pa.string()),
            shares[lang_idx, doc_idx],
        )
        accepted = has_letters & ((coverage >= min_coverage) | (not model.languages))
        return (
            lang_names[main_lang],
            confidence * coverage,
            proportions,
            converged,
            accepted,
        )

    schema = "lang_pred string, score double, proportions map<string, double>, converged boolean, accepted boolean"
    return with_computed_columns(
        docs_df,
        text_of(text),
        schema,
        predict_batch,
        SLICE_BYTES // (1 + len(model.languages) // 16),
    )


class WordLikelihoods(NamedTuple):
    """Likelihoods and counts of each document's distinct words, stored as a ragged array.

    ``likelihoods`` has one row per language and one column per word, scaled so that each column's maximum is 1.
    """

    likelihoods: np.ndarray
    uses: np.ndarray
    lengths: np.ndarray

    def of(self, doc_mask: np.ndarray) -> WordLikelihoods:
        """Filter the documents with a boolean mask."""
        word_mask = np.repeat(doc_mask, self.lengths)
        return WordLikelihoods(
            self.likelihoods.compress(word_mask, axis=1),
            self.uses[word_mask],
            self.lengths[doc_mask],
        )

    def totals(self, values: np.ndarray | int = 1) -> np.ndarray:
        """Sum ``values`` per document, weighted by word frequency."""
        return reduce_rows(values * self.uses, self.lengths)

    def joint(self, shares: np.ndarray) -> np.ndarray:
        return self.likelihoods * np.repeat(shares, self.lengths, axis=1)

    def responsibilities(self, shares: np.ndarray) -> np.ndarray:
        joint = self.joint(shares)
        return joint / joint.sum(axis=0)


def estimate_proportions(
    words: WordLikelihoods, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over each document's allowed languages and return their shares and the log-likelihood.

    Convergence is checked per document, so results don't depend on batching.
    """
    shares = (allowed / allowed.sum(axis=0)).astype(np.float32)
    active_docs = np.arange(len(words.lengths))
    active_words = words
    for _ in range(MAX_STEPS):
        if not len(active_docs):
            break
        new_shares = (
            active_words.totals(active_words.responsibilities(shares[:, active_docs]))
            / active_words.totals()
        )
        unconverged = (
            np.abs(new_shares - shares[:, active_docs]).max(axis=0) > TOLERANCE
        )
        shares[:, active_docs] = new_shares
        if not unconverged.all():
            active_docs = active_docs[unconverged]
            active_words = active_words.of(unconverged)
    return shares, words.totals(np.log(words.joint(shares).sum(axis=0)))


def select_languages(words: WordLikelihoods, penalties: np.ndarray) -> np.ndarray:
    """Greedily add languages whose log-likelihood gain exceeds the penalty, and return each document's shares.

    Candidates are ranked by their share in the all-language mixture, whose likelihood is also the upper bound used
    for early stopping.
    """
    all_shares, max_loglik = estimate_proportions(
        words, np.ones((len(words.likelihoods), len(words.lengths)), bool)
    )
    ranks = np.argsort(np.argsort(-all_shares, axis=0, kind="stable"), axis=0)
    shares, loglik = estimate_proportions(words, ranks == 0)
    for rank in range(1, len(ranks)):
        can_improve = max_loglik - loglik > penalties
        if not can_improve.any():
            break
        new_shares, new_loglik = estimate_proportions(
            words.of(can_improve), ((shares > 0) | (ranks == rank))[:, can_improve]
        )
        is_improved = new_loglik - loglik[can_improve] > penalties[can_improve]
        improved_docs = np.flatnonzero(can_improve)[is_improved]
        shares[:, improved_docs], loglik[improved_docs] = (
            new_shares[:, is_improved],
            new_loglik[is_improved],
        )
    return shares


def _main_language(
    words: WordLikelihoods, shares: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each document's main language, its confidence, and whether the shares have converged."""
    main_lang = shares.argmax(axis=0)
    doc_idx = np.arange(len(words.lengths))
    responsibilities = words.responsibilities(shares)
    converged = (
        np.abs(words.totals(responsibilities) / words.totals() - shares).max(axis=0)
        <= TOLERANCE
    )
    main_responsibilities = responsibilities[
        np.repeat(main_lang, words.lengths), np.arange(len(words.uses))
    ]
    loglik = words.totals(np.log(words.likelihoods) * main_responsibilities).astype(
        np.float64
    )
    odds = np.exp(loglik - loglik.max(axis=0))
    return (
        main_lang,
        (shares * odds / odds.sum(axis=0))[main_lang, doc_idx].clip(0, 1),
        converged,
    )


def _compute_word_likelihoods(
    texts: pa.Array, model: LanguageModel
) -> tuple[WordLikelihoods, np.ndarray]:
    """Return likelihoods for each text's words that contain a letter, and the model's coverage of those words."""
    tokens = split_runs(texts, _LETTER_BYTES)
    vocabulary, word_ids = tokens.numbered()
    loglik = np.zeros((len(model.languages), len(vocabulary)), np.float32)
    n_ngrams = np.zeros(len(vocabulary), np.int64)
    for buckets, lengths in _ngram_buckets(vocabulary, model.bits):
        loglik += reduce_rows(model.log_probabilities.take(buckets, axis=1), lengths)
        n_ngrams += lengths
    max_loglik = loglik.max(axis=0, initial=-np.inf)
    is_covered = max_loglik > n_ngrams * np.log(0.5**model.bits)
    # Each character is counted once per n-gram order, so divide by MAX_ORDER to avoid overstating the evidence.
    likelihoods = np.exp((loglik - max_loglik) / MAX_ORDER).clip(LIKELIHOOD_FLOOR)

    doc_word_keys, word_counts = np.unique(
        (row_indices(tokens.lengths) << 32 | word_ids)[n_ngrams[word_ids] > 0],
        return_counts=True,
    )
    doc_word_ids = doc_word_keys & 0xFFFFFFFF
    lengths = np.bincount(doc_word_keys >> 32, minlength=len(texts))
    words = WordLikelihoods(
        likelihoods.take(doc_word_ids, axis=1), word_counts.astype(np.float32), lengths
    )
    return words, words.totals(is_covered[doc_word_ids]) / np.maximum(words.totals(), 1)


def _ngram_buckets(
    words: pa.Array, bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a ragged array of each word's n-gram hash buckets, one array per n-gram order.

    Words are lowercased and padded with spaces, and n-grams without a letter are skipped.
    """
    lowercased = pc.utf8_lower(words)
    lengths = pc.utf8_length(lowercased).to_numpy() + 2
    padded = f" {'  '.join(lowercased.to_numpy(zero_copy_only=False))} ".encode(
        "utf-32-le"
    )
    code_points = np.frombuffer(padded, "<u4")[: lengths.sum()]
    is_letter = np.char.isalpha(code_points.view("<U1"))
    remaining_chars = remaining_in_row(lengths)
    hashes = np.zeros(len(code_points), np.uint64)
    has_letter = np.zeros(len(code_points), bool)
    for offset in range(MAX_ORDER):
        hashes = mix_hashes(hashes + np.roll(code_points, -offset))
        has_letter |= np.roll(is_letter, -offset)
        is_valid = has_letter & (remaining_chars > offset)
        yield hash_to_bucket(hashes[is_valid], bits), reduce_rows(is_valid, lengths)
