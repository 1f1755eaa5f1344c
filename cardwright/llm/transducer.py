"""Streaming byte-pair encoding (BPE) and decoding.

Later input can only affect earlier tokens within a bounded lookahead, determined by the merge list
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The encoder computes this lookahead, buffers a
window of about twice that size, and emits each token once it is outside the lookahead. The decoder buffers at most
the bytes of one incomplete character. Neither requires a shuffle.
"""

from __future__ import annotations

import codecs
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from cardwright.llm.batches import text_of, with_computed_columns
from cardwright.llm.vocabulary import (
    BYTE_OF_LETTER,
    ID_TYPE,
    Vocabulary,
    cache_word_ids,
)

# Number of characters or ids passed to a transducer per chunk.
FEED_SIZE = 1 << 16
# Words longer than this are encoded incrementally instead of being buffered until they end.
LONG_WORD = 64

# A merge rule as token ids: (left, right, merged).
Merge = Sequence[int]


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Tokenize each text and add ``n_tokens`` and ``ids`` columns, without truncation or BOS/EOS tokens.

    ``ids`` uses the binary format that training code reads: one little-endian 32-bit integer per token. Null or
    empty text produces no tokens. All rows, including duplicates, and all other columns are preserved. Existing
    columns with the same name as an output column are overwritten. Empty input returns an empty DataFrame.
    """
    encoder = Encoder(vocabulary)

    def encode_texts(texts: pa.Array):
        packed = [
            b"".join(encoder.stream(_iter_chunks(text))) for text in texts.to_pylist()
        ]
        return [len(ids) // ID_TYPE.itemsize for ids in packed], packed

    return with_computed_columns(
        docs, text_of(text), "n_tokens long, ids binary", encode_texts
    )


def decode(
    rows: DataFrame, vocabulary: Vocabulary, ids: str = "ids", readable: bool = False
) -> DataFrame:
    """Decode binary ``ids`` into a ``decoded`` column, matching the ``tokenizers`` library with special tokens kept.

    If the tokenizer file defines no decoder, the output is the raw token strings joined by spaces; set ``readable``
    to get the text they represent instead. Null decodes to an empty string. Unknown ids and a truncated final id
    are skipped, and invalid UTF-8 becomes U+FFFD. Rows and other columns are handled as in ``encode``.
    """
    decoder = Decoder(vocabulary, readable)

    def decode_rows(packed: pa.Array):
        arrays = (
            np.frombuffer(row, ID_TYPE, len(row) // ID_TYPE.itemsize)
            for row in packed.to_pylist()
        )
        return [["".join(decoder.stream(_iter_chunks(array))) for array in arrays]]

    return with_computed_columns(
        rows, coalesce(ids, lit(b"")), "decoded string", decode_rows
    )


def token_lengths(merges: Iterable[Merge]) -> dict[int, int]:
    """Return the length in symbols of each merged token. All other tokens have length one."""
    lengths: dict[int, int] = {}
    for left, right, merged in merges:
        lengths[merged] = lengths.get(left, 1) + lengths.get(right, 1)
    return lengths


def compute_required_lookahead(merges: Sequence[Merge]) -> int:
    """Return the number of symbols that must follow a token before further input can no longer change it.

    Consider encoding a text with and without its continuation, one merge at a time. The encodings agree up to a
    boundary, initially the end of the text. The boundary only moves when a merge crosses it in one of the two
    encodings, and then moves back by the length of the left token. ``max_rollback`` tracks, for each token, how far
    back the boundary can be while that token directly follows it.
    """
    lengths = token_lengths(merges)
    max_rollback = defaultdict(int)
    for left, right, merged in merges:
        max_rollback[merged] = max_rollback[left] = max(
            max_rollback[left], max_rollback[right] + lengths.get(left, 1)
        )
    return max(max_rollback.values(), default=0)


class SymbolTransducer:
    """Applies BPE merges to a pre-token of any length, buffering at most one window of symbols."""

    def __init__(self, merges: Sequence[Merge]):
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._merged = [merged for _, _, merged in merges]
        self._lengths = token_lengths(merges)
        self.lookahead = compute_required_lookahead(merges)
        self.window_size = 2 * self.lookahead + max(self._lengths.values(), default=1)

    def advance(
        self, window: list[int], symbols: Iterator[int], ends: bool
    ) -> Iterator[int]:
        """Read symbols into ``window`` in place and yield finalized tokens. If ``ends`` is set, flush the window."""
        window += islice(symbols, self.window_size - len(window))
        while len(window) == self.window_size:
            consumed = 0
            for token in self.merge(window):
                end = consumed + self._lengths.get(token, 1)
                if end > self.window_size - self.lookahead:
                    break
                yield token
                consumed = end
            window[:] = [*window[consumed:], *islice(symbols, consumed)]
        if ends:
            yield from self.merge(window)
            window.clear()

    def merge(self, window: list[int]) -> list[int]:
        """Apply merges in rank order and return the tokens, treating the window as the complete input."""
        get_rank = self._ranks.get
        no_merge = len(self._merged)
        tokens = [-1, *window, -1]
        ranks = list(map(get_rank, pairwise(tokens), repeat(no_merge)))
        while (min_rank := min(ranks)) < no_merge:
            pos = ranks.index(min_rank)
            del tokens[pos], ranks[pos]
            tokens[pos] = merged = self._merged[min_rank]
            ranks[pos - 1] = get_rank((tokens[pos - 1], merged), no_merge)
            ranks[pos] = get_rank((merged, tokens[pos + 1]), no_merge)
        return tokens[1:-1]


class Encoder:
    """Encodes a stream of text into a stream of token ids.

    The state is the symbol window plus the few characters that must be Unicode-normalized together with the next
    chunk. The window is empty after each word and pre-token, so their ids can be stored in bounded caches.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._transducer = SymbolTransducer(vocabulary.merges.tolist())
        self._words: dict[str, bytes] = {}
        self._pre_tokens: dict[str, bytes] = {}

    def stream(self, parts: Iterable[str]) -> Iterator[bytes]:
        """Yield packed ``ID_TYPE`` ids for a text split into chunks at arbitrary positions."""
        get_cached = self._words.get
        window = []
        pending = ""
        for part in filter(None, parts):
            *words, pending = self._vocabulary.words(pending + part)
            if window and words:
                yield self._encode(window, words.pop(0))
            yield b"".join(
                [
                    get_cached(word)
                    or cache_word_ids(self._words, word, self._encode([], word))
                    for word in words
                ]
            )
            if len(pending) > LONG_WORD:
                head, pending, is_partial = self._vocabulary.cut_word(pending)
                yield self._encode(window, head, is_partial)
        yield self._encode(window, pending)

    def _encode(self, window: list[int], text: str, is_partial: bool = False) -> bytes:
        """Return the ids finalized by a word or word fragment. Its first pre-token continues from ``window``."""
        pre_tokens = self._vocabulary.pre_tokens(text)
        get_cached = self._pre_tokens.get
        partial_index = len(pre_tokens) - is_partial
        packed = []
        for index, pre_token in enumerate(pre_tokens):
            if window or index == partial_index:
                packed.append(
                    self._advance(window, pre_token, ends=index != partial_index)
                )
            else:
                packed.append(
                    get_cached(pre_token)
                    or cache_word_ids(
                        self._pre_tokens, pre_token, self._advance([], pre_token, True)
                    )
                )
        return b"".join(packed)

    def _advance(self, window: list[int], pre_token: str, ends: bool) -> bytes:
        inner_ids = self._vocabulary.inner_ids
        last_ids = self._vocabulary.last_ids
        last = (last_ids if ends else inner_ids)[ord(pre_token[-1])]
        symbols = chain(map(inner_ids.__getitem__, map(ord, pre_token[:-1])), [last])
        return np.fromiter(
            self._transducer.advance(window, symbols, ends), ID_TYPE
        ).tobytes()


class Decoder:
    """Decodes a stream of token ids into a stream of text using an id-to-bytes lookup table."""

    def __init__(self, vocabulary: Vocabulary, readable: bool = False):
        # The last entry stays empty, for out-of-vocabulary ids.
        self._spellings = np.full(max(vocabulary.tokens) + 2, b"", object)
        self._separates = (
            bool(vocabulary.word_end) if readable else not vocabulary.has_decoder
        )
        for token_id, token in vocabulary.tokens.items():
            if token in vocabulary.specials or not (readable or vocabulary.has_decoder):
                self._spellings[token_id] = token.encode() + b" " * self._separates
            else:
                chars = token.removesuffix(vocabulary.word_end) if readable else token
                self._spellings[token_id] = bytes(
                    map(BYTE_OF_LETTER.get, chars)
                ) + b" " * (chars != token)

    def stream(self, parts: Iterable[np.ndarray]) -> Iterator[str]:
        """Yield complete characters for chunks of ids. A trailing separator is only emitted if more output follows."""
        utf8_decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
        separator = b""
        for ids in parts:
            data = separator + b"".join(
                self._spellings[ids.clip(-1, len(self._spellings) - 1)].tolist()
            )
            separator = b" " if self._separates and data.endswith(b" ") else b""
            yield utf8_decoder.decode(data.removesuffix(separator))
        yield utf8_decoder.decode(b"", final=True)


def _iter_chunks(sequence: str | np.ndarray) -> Iterator:
    return (
        sequence[start : start + FEED_SIZE]
        for start in range(0, len(sequence), FEED_SIZE)
    )
