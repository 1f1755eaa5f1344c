"""Hashed bag-of-subwords features and a fastText-style classifier over their averaged embeddings.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016), with subword features from
Bojanowski et al., "Enriching Word Vectors with Subword Information" (2017).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardwright.llm.batches import (
    reduce_rows,
    remaining_in_row,
    row_indices,
    slices,
    split_runs,
    row_offsets,
    to_utf8_buffer,
)
from cardwright.llm.ngram_counts import hash_to_bucket, mix_hashes

NGRAM_SIZES = (3, 4, 5)

# A word is a run of ASCII alphanumeric or non-ASCII characters.
_WORD_BYTES = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
_WORD_SLICE_BYTES = 1 << 18


class SubwordBags(NamedTuple):
    """Two ragged arrays: each text's distinct ``words`` weighted by ``shares``, and each word's subword ``buckets``.

    A word's weight is its occurrence count divided by the total number of subwords in the text.
    """

    words: np.ndarray
    shares: np.ndarray
    n_words: np.ndarray
    buckets: np.ndarray
    n_buckets: np.ndarray

    def average(self, bucket_values: np.ndarray) -> np.ndarray:
        """Average the per-bucket values over each text's subwords. Texts without words get zero."""
        word_sums = reduce_rows(bucket_values.take(self.buckets), self.n_buckets)
        return reduce_rows(word_sums.take(self.words) * self.shares, self.n_words)

    def spread(self, text_grads: np.ndarray, size: int) -> np.ndarray:
        """Apply the transpose of ``average``, backpropagating per-text gradients to ``size`` buckets."""
        word_grads = np.zeros(len(self.n_buckets), text_grads.dtype)
        bucket_grads = np.zeros(size, text_grads.dtype)
        np.add.at(
            word_grads, self.words, np.repeat(text_grads, self.n_words) * self.shares
        )
        np.add.at(bucket_grads, self.buckets, np.repeat(word_grads, self.n_buckets))
        return bucket_grads


def build_subword_bags(texts: pa.Array, bits: int) -> SubwordBags:
    """Hash all subwords of each text into ``2 ** bits`` buckets, processing each distinct word only once."""
    vocabularies, word_ids, counts, n_words = zip(
        *map(_count_words, slices(texts)), strict=True
    )
    merged_vocab = pa.concat_arrays(vocabularies).dictionary_encode()
    global_ids = merged_vocab.indices.to_numpy()
    offsets = row_offsets(np.array(list(map(len, vocabularies))))
    word_ids = np.concatenate(
        [
            global_ids[offset + ids]
            for offset, ids in zip(offsets, word_ids, strict=True)
        ]
    )
    counts = np.concatenate(counts)
    n_words = np.concatenate(n_words)
    hashed_batches = (
        _hash_subwords(batch, bits)
        for batch in slices(merged_vocab.dictionary, _WORD_SLICE_BYTES)
    )
    buckets, n_buckets = map(np.concatenate, zip(*hashed_batches, strict=True))
    n_subwords = reduce_rows(counts * n_buckets.astype(np.float32)[word_ids], n_words)
    return SubwordBags(
        word_ids, counts / np.repeat(n_subwords, n_words), n_words, buckets, n_buckets
    )


class SubwordModel(NamedTuple):
    """Embedding ``vectors`` (one column per bucket) and the ``weights`` and ``biases`` of a softmax over their mean."""

    vectors: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return mean subword embeddings, one column per text. Texts without words get a zero vector."""
        bags = build_subword_bags(texts, self.vectors.shape[1].bit_length() - 1)
        return np.stack([bags.average(dimension) for dimension in self.vectors])

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return class probabilities with shape ``(n_classes, n_texts)``."""
        logits = (self.weights[:, :, None] * self.embed(texts).astype(np.float64)).sum(
            axis=1
        )
        return softmax(logits + self.biases[:, None])


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


def _count_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    runs = split_runs(pc.utf8_lower(texts), _WORD_BYTES)
    vocabulary, word_ids = runs.numbered()
    # Keep each text's words in first-occurrence order so floating-point sums do not depend on batching.
    encoded = pa.array(row_indices(runs.lengths) << 32 | word_ids).dictionary_encode()
    keys = encoded.dictionary.to_numpy()
    counts = np.bincount(encoded.indices.to_numpy())
    return (
        vocabulary,
        keys.astype(np.int32),
        counts.astype(np.float32),
        np.bincount(keys >> 32, minlength=len(texts)),
    )


def _hash_subwords(words: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Add boundary markers to each word, then hash its character n-grams and the whole word into buckets."""
    prefix, suffix, separator = (
        pa.scalar(marker, words.type) for marker in ("<", ">", "")
    )
    padded = pc.binary_join_element_wise(prefix, words, suffix, separator)
    lengths = pc.utf8_length(padded).to_numpy()
    code_points = np.frombuffer(
        to_utf8_buffer(padded)[0].decode().encode("utf-32-le"), np.uint32
    ).astype(np.uint64)
    remaining = remaining_in_row(lengths)
    hashes = code_points
    columns = []
    for size in range(2, max(NGRAM_SIZES) + 1):
        hashes = mix_hashes(hashes) + np.roll(code_points, 1 - size)
        if size in NGRAM_SIZES:
            columns.append(hash_to_bucket(mix_hashes(hashes), bits).astype(np.int32))
    buckets = np.column_stack(columns)
    is_valid = remaining[:, None] >= NGRAM_SIZES
    # No n-gram starts at a word's last character, so reuse that slot for the whole-word bucket.
    word_hashes = mix_hashes(
        reduce_rows(
            mix_hashes(code_points << 32 | remaining.astype(np.uint64)), lengths
        )
    )
    buckets[remaining == 1, 0], is_valid[remaining == 1, 0] = (
        hash_to_bucket(word_hashes, bits),
        True,
    )
    return buckets[is_valid], 1 + sum(
        np.maximum(lengths - size + 1, 0) for size in NGRAM_SIZES
    )
