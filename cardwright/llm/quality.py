"""Quality filtering using base heuristic rules and a likelihood ratio between trusted documents and the raw corpus.

Both datasets are modelled as multinomials over hashed unigrams and bigrams of words and punctuation (Xie et al.,
"Data Selection for Language Models via Importance Resampling", 2023). A document's score is its mean log-likelihood
ratio per n-gram. Ordinary prose scores near zero, while text dominated by n-grams that are rare in trusted documents
scores much lower. Filtering is deterministic: all documents use the same threshold, with no random sampling.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cardwright.llm.batches import (
    WHITE_SPACE,
    reduce_rows,
    remaining_in_row,
    row_indices,
    split_runs,
    text_of,
    to_utf8_buffer,
    with_computed_columns,
)
from cardwright.llm.ngram_counts import hash_to_bucket, count_buckets, mix_hashes

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOLS = b"#*$%&|<>"

# Byte classes for tokenization: 0 = whitespace (dropped), 1 = alphanumeric or non-ASCII, 2 = punctuation.
_TOKEN_BYTES = bytes(
    0 if byte in WHITE_SPACE else 1 if byte >= 0x80 or chr(byte).isalnum() else 2
    for byte in range(256)
)
_LINE_BYTES = bytes(byte != ord("\n") for byte in range(256))
_SYMBOL_BYTES = bytes(byte in SYMBOLS for byte in range(256))


class QualityModel(NamedTuple):
    """Log ratio of trusted to raw probability for each of ``2 ** bits`` n-gram buckets."""

    log_ratios: np.ndarray
    bits: int


def fit_quality(
    trusted: DataFrame,
    corpus: DataFrame,
    text: str = "text",
    bits: int = 16,
    pseudo_count: float = 5.0,
) -> QualityModel:
    """Fit a fixed-size model from the n-gram counts of all ``trusted`` documents and the full ``corpus``.

    Raw counts are scaled to the trusted total and both are smoothed with ``pseudo_count``, so low-count buckets are
    neutral. If either input has no words, all buckets are neutral. Null text is treated as empty. Duplicate rows are
    all counted, so a text that is heavily duplicated in the corpus but not in the trusted documents scores low.
    """
    trusted_counts, raw_counts = (
        _count_ngrams(docs, text, bits) for docs in (trusted, corpus)
    )
    expected_counts = (
        raw_counts * (trusted_counts.sum() / raw_counts.sum())
        if raw_counts.any()
        else trusted_counts
    )
    return QualityModel(
        np.log((trusted_counts + pseudo_count) / (expected_counts + pseudo_count)), bits
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text", threshold: float = -0.5
) -> DataFrame:
    """Add the base metrics, ``log_ratio``, ``base_failed`` and ``kept``, computed over each document's full text.

    Words are delimited by ASCII whitespace. The metrics are ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in trigrams that
    occur more than once). A text fails the base rules if it has fewer than 50 words or more than half of them are
    repeated. Otherwise, ``kept`` is true when ``log_ratio >= threshold``.

    Null or empty text gets all-zero metrics and fails. All rows, including duplicates, and all other columns are
    preserved. Existing columns with an output name are overwritten. Empty input returns an empty DataFrame.
    """

    def compute_metrics(texts: pa.Array):
        ngrams = list(_ngram_buckets(*_hash_tokens(texts), model.bits))
        log_ratio_sum = sum(
            reduce_rows(model.log_ratios[buckets], lengths)
            for buckets, lengths in ngrams
        )
        return *_compute_base_metrics(texts), log_ratio_sum / np.maximum(
            sum(lengths for _, lengths in ngrams), 1
        )

    schema = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_ratio double"
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    flag_cols = {
        "base_failed": base_failed,
        "kept": ~base_failed & (col("log_ratio") >= threshold),
    }
    return with_computed_columns(
        docs, text_of(text), schema, compute_metrics
    ).withColumns(flag_cols)


def _count_ngrams(docs: DataFrame, text: str, bits: int) -> np.ndarray:
    def count_batch(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray]]:
        for buckets, _ in _ngram_buckets(*_hash_tokens(batch["text"]), bits):
            yield "all", np.bincount(buckets, minlength=1 << bits)

    totals = count_buckets(
        docs.select(text_of(text).alias("text")), count_batch, bits, max_classes=1
    )
    return totals.get("all", np.zeros(1 << bits))


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    runs = split_runs(texts, _TOKEN_BYTES)
    tokens, token_ids = runs.numbered()
    encoded = tokens.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return (
        np.fromiter(map(xxhash.xxh64_intdigest, encoded), np.uint64, len(encoded))[
            token_ids
        ],
        runs.lengths,
    )


def _ngram_buckets(
    hashes: np.ndarray, lengths: np.ndarray, bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the unigram buckets, then the bigram buckets, as ragged arrays with one row per text."""
    yield hash_to_bucket(hashes, bits), lengths
    starts = np.flatnonzero(remaining_in_row(lengths) > 1)
    yield hash_to_bucket(
        mix_hashes(3 * hashes[starts] + hashes[starts + 1]), bits
    ), np.maximum(lengths - 1, 0)


def _compute_base_metrics(texts: pa.Array) -> tuple[np.ndarray, ...]:
    runs = split_runs(texts)
    words, word_ids = runs.numbered()
    utf8_bytes, byte_lengths = to_utf8_buffer(texts)
    return (
        runs.lengths,
        reduce_rows(pc.utf8_length(words).to_numpy()[word_ids], runs.lengths),
        reduce_rows(
            np.frombuffer(utf8_bytes.translate(_SYMBOL_BYTES), bool), byte_lengths
        ),
        _count_duplicate_lines(texts),
        _count_repeated_words(word_ids, runs.lengths),
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    runs = split_runs(texts, _LINE_BYTES)
    lines, line_ids = runs.numbered()
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    keys = np.sort((row_indices(runs.lengths) << 32 | line_ids)[has_word[line_ids]])
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _count_repeated_words(word_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Count the words in each text that belong to a repeated n-gram.

    N-gram ids are dictionary-encoded one word at a time, starting from the row index, so they cannot collide.
    """
    starts = np.flatnonzero(remaining_in_row(lengths) >= REPEAT_WINDOW)
    ngram_ids = row_indices(lengths)[starts]
    for i in range(REPEAT_WINDOW):
        ngram_ids = (
            pa.array(ngram_ids << 32 | word_ids[starts + i])
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[
        starts[np.bincount(ngram_ids)[ngram_ids] > 1][:, None]
        + np.arange(REPEAT_WINDOW)
    ] = True
    return reduce_rows(is_repeated, lengths)
