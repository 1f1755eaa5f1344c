"""Toxicity scoring using averaged subword embeddings and a linear softmax classifier (``subword_bags``).

A misspelled insult that is absent from the training data still shares most of its character n-grams, and therefore
their embeddings, with the correct spelling. Spark draws a bounded sample of each class, the embeddings and classifier
are trained jointly on it, and Spark then scores each document's full text without a shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from cardwright.llm.batches import text_of, with_computed_columns
from cardwright.llm.subword_bags import (
    SubwordBags,
    SubwordModel,
    build_subword_bags,
    softmax,
)
from cardwright.plans.basics import join_skewed, materialize, union_all

CLEAN, TOXIC = CLASSES = (0, 1)

# Adam learning rates for the vectors, weights and biases, and decay rates for the first and second moments.
_LEARNING_RATES = (3.0, 0.05, 0.1)
_ADAM_BETAS = (0.9, 0.99)
# Smoothing keeps a subword close to neutral until it has roughly this many occurrences.
_PRIOR_PSEUDOCOUNT = 30


class TrainingSettings(NamedTuple):
    """Per-class sample limits, bucket count (``2 ** bits``), embedding size and number of training steps."""

    max_examples: int = 5000
    max_bytes: int = 16 << 20
    bits: int = 18
    dimensions: int = 8
    steps: int = 50


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    settings: TrainingSettings = TrainingSettings(),
) -> SubwordModel:
    """Train a classifier on the documents labelled 0 or 1 in ``labels``. Training is deterministic.

    Each class is sampled by hash, up to ``max_examples`` distinct texts and ``max_bytes``, and weighted to preserve
    the original class distribution. Texts are deduplicated and never truncated.

    Rows with a null key or a null or invalid label are ignored. A text with conflicting labels is treated as toxic,
    and null text as empty. If only one class is present, the model predicts its smoothed frequency for every text.
    With no training examples, every text scores 0.25.
    """
    examples, class_sizes = _sample_examples(docs, labels, key, text, label, settings)
    targets = np.equal.outer(CLASSES, examples["label"].to_numpy()).astype(np.float32)
    class_weights = (
        class_sizes / targets.sum(axis=1).clip(1) / max(class_sizes.sum(), 1)
    )
    bags = build_subword_bags(examples["text"].combine_chunks(), settings.bits)
    return train(
        bags,
        targets,
        (class_weights @ targets).astype(np.float32),
        class_sizes + [1.5, 0.5],
        settings,
    )


def score_toxicity(
    docs: DataFrame, model: SubwordModel, text: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, and ``predicted``: 1 if ``score >= threshold``, else 0.

    Null or empty text has no subwords, so its score depends only on the biases. Texts are never truncated. All rows,
    including duplicates, and all other columns are preserved. Existing ``score`` and ``predicted`` columns are
    overwritten. Empty input returns an empty DataFrame.
    """
    scored = with_computed_columns(
        docs,
        text_of(text),
        "score double",
        lambda texts: [model.probabilities(texts)[TOXIC]],
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def train(
    bags: SubwordBags,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    prior: np.ndarray,
    settings: TrainingSettings,
) -> SubwordModel:
    """Minimize the weighted cross-entropy with Adam, updating the embeddings and classifier at every step.

    ``targets`` is one-hot encoded with one row per class. ``prior`` holds the class odds that initialize the biases.
    """
    model = SubwordModel(
        np.zeros((settings.dimensions, 1 << settings.bits), np.float32),
        np.random.default_rng(0)
        .normal(size=(len(targets), settings.dimensions))
        .astype(np.float32),
        np.log(prior / prior.sum()).astype(np.float32),
    )
    if not targets.any(axis=1).all():
        return model

    lrs = (
        _LEARNING_RATES[0]
        * _compute_bucket_relevance(bags, targets, 1 << settings.bits),
        *_LEARNING_RATES[1:],
    )
    moments = [np.zeros((2, *parameter.shape), np.float32) for parameter in model]
    for step in range(1, settings.steps + 1):
        grads = compute_gradients(model, bags, targets, sample_weights)
        for parameter, (first_moment, second_moment), grad, lr in zip(
            model, moments, grads, lrs, strict=True
        ):
            first_moment += (1 - _ADAM_BETAS[0]) * (grad - first_moment)
            second_moment += (1 - _ADAM_BETAS[1]) * (grad * grad - second_moment)
            grad_rms = np.sqrt(second_moment / (1 - _ADAM_BETAS[1] ** step)) + 1e-12
            parameter -= lr * first_moment / ((1 - _ADAM_BETAS[0] ** step) * grad_rms)
    return model


def compute_gradients(
    model: SubwordModel,
    bags: SubwordBags,
    targets: np.ndarray,
    sample_weights: np.ndarray,
) -> SubwordModel:
    """Compute the gradient of the weighted cross-entropy with respect to each parameter.

    Averaging is linear, so it is applied to the per-bucket logits, which are smaller than the embeddings.
    """
    bucket_margins = (model.weights[TOXIC] - model.weights[CLEAN]) @ model.vectors
    margins = bags.average(bucket_margins)
    errors = (
        softmax(np.stack([np.zeros_like(margins), margins]) + model.biases[:, None])
        - targets
    ) * sample_weights
    bucket_grads = bags.spread(errors[TOXIC], len(bucket_margins))
    bucket_grads = np.stack([-bucket_grads, bucket_grads])
    return SubwordModel(
        model.weights.T @ bucket_grads,
        bucket_grads @ model.vectors.T,
        errors.sum(axis=1),
    )


def _compute_bucket_relevance(
    bags: SubwordBags, targets: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Score how well each bucket discriminates between classes, from 0 to 1, to scale its learning rate.

    Insults make up only a few percent of words. With a uniform learning rate, the many rare subwords would overfit
    the training examples before the embeddings for those insults were learned.
    """
    unweighted_bags = bags._replace(shares=np.ones_like(bags.shares))
    counts = np.stack(
        [unweighted_bags.spread(class_mask, n_buckets) for class_mask in targets]
    )
    totals = counts.sum(axis=1, keepdims=True) + 1
    log_freqs = np.log(counts / totals + _PRIOR_PSEUDOCOUNT / totals.sum())
    log_ratios = np.abs(log_freqs[TOXIC] - log_freqs[CLEAN])
    return (log_ratios / max(log_ratios.max(), 1e-6)) ** 3


def _sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    key: str,
    text: str,
    label: str,
    settings: TrainingSettings,
) -> tuple[pa.Table, np.ndarray]:
    """Return a stratified ``(text, label)`` sample, selected by hash alone, and the distinct text count per class."""
    doc_labels = labels.select(
        col(key).alias("key"), col(label).try_cast("int").alias("label")
    )
    doc_labels = (
        doc_labels.where(col("label").isin(*CLASSES))
        .groupBy("key")
        .agg(F.max("label").alias("label"))
    )
    texts = docs.select(col(key).alias("key"), text_of(text).alias("text")).withColumn(
        "draw", xxhash64("text")
    )
    candidates = materialize(
        join_skewed(
            texts.select("key", "draw", octet_length("text").alias("size")),
            doc_labels,
            "key",
        )
        .groupBy("draw", "size")
        .agg(F.min("key").alias("key"), F.max("label").alias("label"))
    )
    class_sizes = dict(candidates.groupBy("label").count().collect())

    def sample_class(class_id: int) -> DataFrame:
        eligible = candidates.where(
            (col("label") == class_id) & (col("size") <= settings.max_bytes)
        )
        return eligible.orderBy("draw").limit(settings.max_examples)

    sample = union_all(map(sample_class, CLASSES)).toArrow().sort_by("draw")
    in_class = np.equal.outer(CLASSES, sample["label"].to_numpy())
    cumulative_bytes = (
        np.cumsum(in_class * sample["size"].to_numpy(), axis=1, dtype=np.int64)
        * in_class
    ).sum(axis=0)
    selected = docs.sparkSession.createDataFrame(
        sample.filter(cumulative_bytes <= settings.max_bytes)
    )
    examples = (
        texts.join(broadcast(selected), ["key", "draw"])
        .select("draw", "text", "label")
        .distinct()
    )
    return examples.toArrow().sort_by("draw"), np.array(
        [class_sizes.get(class_id, 0) for class_id in CLASSES]
    )
