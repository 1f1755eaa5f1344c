"""Main text extraction from web pages using maximum subsequence segmentation.

Words get positive scores and tags negative ones, and a linear scan finds the contiguous span with the highest total
(Pasternack and Roth, "Extracting Article Text from the Web with Maximum Subsequence Segmentation", 2009). Weights are
learned from labelled pages: logistic regression on a token's features gives the probability ``p`` that it is main
text. A word then scores ``-log(1 - p)`` and a tag ``log(p)``. Spark aggregates token counts from the labelled pages;
extraction needs no shuffle.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, pmod, xxhash64

from cardwright.llm.batches import reduce_rows, text_of, with_computed_columns
from cardwright.llm.page_elements import parse_page
from cardwright.llm.page_tokens import (
    FURNITURE,
    INSIDE,
    NAME_PRIORS,
    STRUCTURE_PRIORS,
    UNMARKED,
    Token,
    tokenize_page,
)
from cardwright.plans.basics import materialize

# Name features are hashed into a table of this size, which fixes the model size without dropping any.
HASH_TABLE_SIZE = 1 << 18
MAX_PAGES = 2000
# A token is boilerplate if the log-odds from its names and their shape fall below this threshold.
BOILERPLATE_THRESHOLD = -4.0
# A best span scoring below this, such as a single link, is not treated as an article.
MIN_SCORE = 0.5

# L2 regularisation towards the priors, for name and structural features. The latter scales with the number of labelled
# tokens, so that the few sites in a training set cannot dominate the weights of structures such as boxes and links.
_NAME_PULL, _STRUCTURE_PULL = 0.05, 0.2
# Assumed fraction of incorrect labels, so that a few of them cannot override a reliable name feature.
_LABEL_NOISE = 0.02
# Maximum number of tokens that a run of words counts as during training.
_RUN_WORDS = 10
_STEPS, _STEP_SIZE = 300, 1.0
_PRIORS = STRUCTURE_PRIORS | NAME_PRIORS
_RESERVED_SLOTS = {feature: slot for slot, feature in enumerate(_PRIORS)}


class Weights(NamedTuple):
    """Learned offsets to each feature's prior log-odds, indexed by hash table slot."""

    learned: np.ndarray = np.zeros(HASH_TABLE_SIZE, np.float32)

    def log_odds(self, features: Iterable[str]) -> float:
        return sum(
            _PRIORS.get(feature, 0.0) + self.learned.item(_slot(feature))
            for feature in features
        )


def label_by_markup(
    pages_df: DataFrame, html: str = "html", max_pages: int = MAX_PAGES
) -> DataFrame:
    """Return ``(html, main_text)`` for up to ``max_pages`` distinct pages with article markup, sampled by hash.

    This provides training data without manual labels: the label is the text inside ``<article>`` or ``<main>``,
    excluding anything the priors classify as boilerplate. Pages that are null or have no such text are dropped.
    """

    def extract_label(page: str) -> str:
        return _render(
            token
            for token in _collapse_boilerplate(page, Weights())
            if token.zone == INSIDE
        )

    marked_df = pages_df.select(text_of(html).alias("html")).where(
        col("html").rlike(r"(?i)<(?:article|main)\b")
    )
    sample_df = _sample(marked_df, max_pages)
    labelled_df = with_computed_columns(
        sample_df,
        col("html"),
        "main_text string",
        lambda batch: [map(extract_label, batch.to_pylist())],
    )
    return labelled_df.where(col("main_text") != "")


def fit_weights(
    labelled_df: DataFrame,
    html: str = "html",
    main_text: str = "main_text",
    max_pages: int = MAX_PAGES,
) -> Weights:
    """Fit weights on up to ``max_pages`` distinct pages, sampled by hash, and their main text (one block per line).

    Each page is also counted without its article markup, and again without its title as well, so that the model
    learns from name features instead of relying on the markup. Null pages are treated as empty, and rows with a null
    label are ignored. With no training pages, only the priors apply.
    """

    def count_batch(pairs: pa.Array):
        return [[_count_tokens(page, label) for page, label in pairs.to_pylist()]]

    pair = array(text_of(html), text_of(main_text)).alias("pair")
    pairs_df = _sample(
        materialize(labelled_df.where(col(main_text).isNotNull()).select(pair)),
        max_pages,
    )
    schema = "counts array<struct<features: array<string>, is_main: boolean, n: long>>"
    counts_df = with_computed_columns(
        pairs_df, col("pair"), schema, count_batch
    ).select(inline("counts"))
    totals_df = counts_df.groupBy("features", "is_main").agg(F.sum("n").alias("n"))
    return _fit_logistic_regression(
        totals_df.withColumn("order", xxhash64("features", "is_main"))
        .toArrow()
        .sort_by("order")
    )


def extract_main_text(
    pages_df: DataFrame, weights: Weights, html: str = "html"
) -> DataFrame:
    """Add a ``text`` column with the blocks of each full page's highest-scoring span, in page order, one per line.

    Character references are decoded and whitespace within a block is collapsed to one space. Boilerplate inside the
    span, such as an advert between two paragraphs, is removed. Ties go to the first span. Pages that are null, empty
    or have no article produce an empty string. All rows, including duplicates, and other columns are preserved; an
    existing ``text`` column is overwritten. Empty input produces empty output.
    """

    def extract_batch(batch: pa.Array):
        return [[extract_page_text(page, weights) for page in batch.to_pylist()]]

    return with_computed_columns(pages_df, text_of(html), "text string", extract_batch)


def extract_page_text(page: str, weights: Weights) -> str:
    tokens, scores = score_tokens(page, weights)
    start, end, total = find_best_span(scores)
    if total < MIN_SCORE:
        return ""
    first_block = tokens[start].block
    last_block = tokens[end - 1].block
    return _render(
        token for token in tokens if first_block <= token.block <= last_block
    )


def score_tokens(page: str, weights: Weights) -> tuple[list[Token], list[float]]:
    """Return a page's tokens and each token's contribution to a span's score."""

    @lru_cache(maxsize=None)
    def score_word_and_tag(
        zone: str, kind: str, traits: tuple[str, ...], names: tuple[str, ...]
    ) -> tuple[float, float]:
        log_odds = weights.log_odds((zone, kind, *traits, *names))
        softplus_term = math.log1p(math.exp(-abs(log_odds)))
        return max(log_odds, 0) + softplus_term, min(log_odds, 0) - softplus_term

    tokens = list(_collapse_boilerplate(page, weights))
    return tokens, [
        (
            score_word_and_tag(*t[:4])[0] * t.n_words
            if t.text
            else score_word_and_tag(*t[:4])[1]
        )
        for t in tokens
    ]


def find_best_span(scores: Iterable[float]) -> tuple[int, int, float]:
    """Return the start, exclusive end and total of the first maximum-sum contiguous span, which may be empty."""
    best_span, start, total = (0, 0, 0.0), 0, 0.0
    for i, score in enumerate(scores):
        if total <= 0:
            start, total = i, 0.0
        total += score
        if total > best_span[2]:
            best_span = (start, i + 1, total)
    return best_span


def _collapse_boilerplate(page: str, weights: Weights) -> Iterator[Token]:
    """Yield a page's tokens, collapsing each boilerplate run into one tag so that it doesn't split the article."""
    cached_log_odds = lru_cache(maxsize=None)(weights.log_odds)
    for is_boilerplate, run in groupby(
        tokenize_page(parse_page(page)),
        lambda t: cached_log_odds(t.names) < BOILERPLATE_THRESHOLD,
    ):
        if is_boilerplate:
            yield next(run)._replace(
                kind=FURNITURE, traits=(), names=(), text="", n_words=0
            )
        else:
            yield from run


def _sample(df: DataFrame, max_rows: int) -> DataFrame:
    hash_bucket = pmod(xxhash64(*df.columns), lit(max(df.count(), 1)))
    sample_df = (
        df.where(hash_bucket < max_rows)
        .distinct()
        .orderBy(hash_bucket, *df.columns)
        .limit(max_rows)
    )
    return sample_df.repartition(math.ceil(max_rows / 250))


def _count_tokens(html: str, label: str) -> list[tuple[tuple[str, ...], bool, int]]:
    """Count the occurrences of each feature set inside and outside the main text.

    Main text is the span that best matches the label, excluding blocks that are missing from the label.
    """
    page = parse_page(html)
    label_lines = {" ".join(line.split()) for line in label.split("\n")}
    tokens = tokenize_page(page)
    block_texts = {
        block: _render(group) for block, group in groupby(tokens, attrgetter("block"))
    }
    start, end, _ = find_best_span(
        token.n_words * (1 if block_texts[token.block] in label_lines else -1)
        for token in tokens
    )
    # A tag is not main text if the words with the same names all fall outside the main text.
    main_names = {
        token.names
        for token in tokens[start:end]
        if token.n_words and block_texts[token.block] in label_lines
    }
    boilerplate_names = {
        token.names for token in tokens if token.n_words and token.names
    } - main_names

    counts: Counter[tuple[tuple[str, ...], bool]] = Counter()
    for i, (token, unmarked) in enumerate(
        zip(tokens, tokenize_page(page, use_marks=False), strict=True)
    ):
        matches_label = (
            block_texts[token.block] in label_lines
            if token.text
            else token.names not in boilerplate_names
        )
        for zone, kind, traits, names in {
            token[:4],
            unmarked[:4],
            (UNMARKED, *unmarked[1:4]),
        }:
            n = min(token.n_words, _RUN_WORDS) if token.text else 1
            counts[
                (zone, kind, *traits, *names), matches_label and start <= i < end
            ] += n
    return [(*key, n) for key, n in counts.items() if n]


def _fit_logistic_regression(counts: pa.Table) -> Weights:
    """Fit a logistic regression regularised towards the priors, using RMSProp with a decaying learning rate."""
    features = counts["features"].combine_chunks()
    lengths = features.value_lengths().to_numpy()
    encoded = features.flatten().dictionary_encode()
    feature_names = encoded.dictionary.to_pylist()
    indices = encoded.indices.to_numpy()
    slots, slot_idx = np.unique(
        np.array(list(map(_slot, feature_names)), np.int64), return_inverse=True
    )
    priors = reduce_rows(
        np.array([_PRIORS.get(name, 0.0) for name in feature_names])[indices], lengths
    )
    n = counts["n"].to_numpy()
    is_main = counts["is_main"].to_numpy()
    indices = slot_idx[indices]

    l2_strengths = np.where(
        slots < len(STRUCTURE_PRIORS), _STRUCTURE_PULL * n.sum(), _NAME_PULL
    )
    weights = np.zeros(len(slots))
    squared_gradients = np.ones(len(slots))
    for learning_rate in np.linspace(_STEP_SIZE, 0, _STEPS):
        probs = 0.5 + 0.5 * np.tanh(
            (priors + reduce_rows(weights[indices], lengths)) / 2
        )
        noisy_probs = _LABEL_NOISE + (1 - 2 * _LABEL_NOISE) * probs
        errors = (
            (noisy_probs - is_main)
            * probs
            * (1 - probs)
            / (noisy_probs * (1 - noisy_probs))
        )
        gradients = (
            np.bincount(indices, np.repeat(n * errors, lengths), len(slots))
            + l2_strengths * weights
        )
        squared_gradients = 0.9 * squared_gradients + gradients**2
        weights -= learning_rate * gradients / np.sqrt(squared_gradients + 1e-12)
    return Weights(np.bincount(slots, weights, HASH_TABLE_SIZE).astype(np.float32))


def _slot(feature: str) -> int:
    if feature in _RESERVED_SLOTS:
        return _RESERVED_SLOTS[feature]
    return len(_RESERVED_SLOTS) + zlib.crc32(feature.encode()) % (
        HASH_TABLE_SIZE - len(_RESERVED_SLOTS)
    )


def _render(tokens: Iterable[Token]) -> str:
    blocks = (
        "".join(token.text for token in block)
        for _, block in groupby(tokens, attrgetter("block"))
    )
    return "\n".join(filter(None, (" ".join(block.split()) for block in blocks)))
