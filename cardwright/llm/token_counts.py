"""Token counting using vectorized byte-pair encoding (BPE) over ragged arrays.

A batch's pre-tokens are concatenated into one array. Each iteration uses a few array operations to find every
pre-token's lowest-ranked pair and merge all its occurrences. The remaining symbols are the tokens. No shuffle is
required, and each task caches encoded words to avoid merging them again.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cardwright.llm.batches import (
    to_list_array,
    reduce_rows,
    row_offsets,
    text_of,
    with_computed_columns,
)
from cardwright.llm.vocabulary import ID_TYPE, Vocabulary, cache_word_ids

_ABSORBED = -1
_NO_MERGE = np.iinfo(np.uint32).max


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for each document's full text, without adding BOS or EOS tokens.

    Null text is treated as empty, and a special token's literal string counts as one token. All rows, including
    duplicates, and all other columns are preserved. Existing columns with an output name are overwritten. Empty
    input returns an empty DataFrame.
    """
    encoder = BatchBpeEncoder(vocabulary)

    def count_batch(texts: pa.Array):
        return pc.binary_length(texts), encoder.encode(texts)[1]

    return with_computed_columns(
        docs, text_of(text), "n_bytes long, n_tokens long", count_batch
    )


class BatchBpeEncoder:
    """BPE encoder for batches of texts. It holds a bounded word cache, so each task uses its own copy."""

    def __init__(self, vocabulary: Vocabulary):
        left, right, self._merged = vocabulary.merges.T
        self._vocabulary = vocabulary
        self._pairs = pd.Index(_pack_pair_keys(left, right))
        self._memo: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the token count per text."""
        words = pa.array(
            map(self._vocabulary.words, texts.to_pylist()),
            pa.list_(pa.large_string()),
            size=len(texts),
        )
        encoded = words.flatten().dictionary_encode()
        ids = self._recall(
            encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ).take(encoded.indices)
        lengths = reduce_rows(
            ids.value_lengths().to_numpy(), words.value_lengths().to_numpy()
        )
        return ids.flatten().to_numpy(), lengths

    def merge(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all BPE merges to a ragged array of non-empty sequences and return the tokens as a ragged array."""
        symbols, active_lengths = symbols.copy(), lengths
        # Track the symbol indices of sequences still being merged, and the rank of the pair starting at each index.
        active = np.arange(len(symbols), dtype=np.int32)
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        while len(active_lengths):
            starts = row_offsets(active_lengths)
            ranks[starts + active_lengths - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, starts)
            can_merge = min_ranks < _NO_MERGE
            keep = np.repeat(can_merge, active_lengths)
            matches = _drop_overlapping_matches(
                np.flatnonzero(keep & (ranks == np.repeat(min_ranks, active_lengths)))
            )

            merged_indices = active[matches]
            symbols[merged_indices], symbols[active[matches + 1]] = (
                self._merged[ranks[matches]],
                _ABSORBED,
            )
            keep[matches + 1] = False
            active_lengths = (
                active_lengths
                - np.diff(np.searchsorted(matches, starts), append=len(matches))
            )[can_merge]
            active, ranks = active[keep], ranks[keep]

            # Only the pairs on either side of a merged symbol need their ranks recomputed.
            positions = np.searchsorted(active, merged_indices)
            changed = np.concatenate([positions - 1, positions])
            ranks[changed] = self._ranks(
                symbols[active[changed]], symbols[active.take(changed + 1, mode="clip")]
            )
        is_token = symbols != _ABSORBED
        return symbols[is_token], reduce_rows(is_token, lengths)

    def _recall(self, words: list[str]) -> pa.ListArray:
        """Look up the token ids of distinct words in the cache, encoding any misses."""
        packed = list(map(self._memo.get, words))
        cache_misses = [i for i, ids in enumerate(packed) if ids is None]
        for i, ids in zip(
            cache_misses,
            self._encode_words([words[i] for i in cache_misses]),
            strict=True,
        ):
            packed[i] = cache_word_ids(self._memo, words[i], ids)
        lengths = (
            np.fromiter(map(len, packed), np.int64, len(packed)) // ID_TYPE.itemsize
        )
        return to_list_array(np.frombuffer(b"".join(packed), ID_TYPE), lengths)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        pre_tokens, word_offsets = [], [0]
        for word in words:
            pre_tokens += self._vocabulary.pre_tokens(word)
            word_offsets.append(len(pre_tokens))
        ids, lengths = self.merge(*self._vocabulary.symbols(pre_tokens))
        packed = ids.tobytes()
        byte_offsets = np.append(0, np.cumsum(lengths))[word_offsets] * ID_TYPE.itemsize
        return [packed[start:end] for start, end in pairwise(byte_offsets.tolist())]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank. Pairs with no merge rule get -1, which wraps around to ``_NO_MERGE``."""
        return self._pairs.get_indexer(_pack_pair_keys(left, right)).astype(np.uint32)


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_overlapping_matches(matches: np.ndarray) -> np.ndarray:
    """Keep every other match, from the left, in runs like "aaaa" where adjacent pairs share a symbol."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(matches, prepend=-2) > 1, matches, 0)
    )
    return matches[(matches - run_starts) % 2 == 0]
