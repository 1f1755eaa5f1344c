"""Bin-pack documents into training sequences: pair up large chunks, then place the rest with best-fit decreasing.

Chunks of equal length are interchangeable, so the algorithm runs on the length histogram, which has at most
``capacity`` entries regardless of corpus size. Spark then ranks all chunks by length and joins each to its slot.
The result is equivalent to packing the corpus globally, so there are no half-empty sequences left over per shard.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    collect_list,
    expr,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
)

from cardwright.llm.batches import (
    unique_column_name,
    text_of,
    with_computed_columns,
    with_struct_fields,
)
from cardwright.llm.token_counts import BatchBpeEncoder
from cardwright.llm.vocabulary import ID_TYPE, Vocabulary
from cardwright.plans.basics import materialize
from cardwright.plans.numbering import assign_ids

DEFAULT_CAPACITY = 2048


def chunk_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = DEFAULT_CAPACITY,
    end_id: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the tokens into chunks only if they exceed ``capacity``.

    Returns ``(key, piece, start, length, ids)``, where ``ids`` is binary with one little-endian 32-bit integer per
    token. Null or empty text yields one chunk containing ``end_id``. Each row is chunked independently, even if its
    key is null or duplicated. Other columns are ignored.
    """
    encoder = BatchBpeEncoder(vocabulary)
    bytes_per_token = ID_TYPE.itemsize

    def encode(texts: pa.Array):
        ids, lengths = encoder.encode(texts)
        tokens_per_doc = np.split(
            np.insert(ids, np.cumsum(lengths), end_id), np.cumsum(lengths + 1)
        )[:-1]
        return [
            [
                [
                    tokens[start : start + capacity].tobytes()
                    for start in range(0, len(tokens), capacity)
                ]
                for tokens in tokens_per_doc
            ]
        ]

    encoded = with_computed_columns(
        docs.select(key, text), text_of(text), "pieces array<binary>", encode
    )
    return encoded.select(key, posexplode("pieces").alias("piece", "ids")).select(
        key,
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        (F.length("ids") / bytes_per_token).cast("long").alias("length"),
        "ids",
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = DEFAULT_CAPACITY,
    order: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence, both contiguous from 0.

    Chunks of equal ``length`` are assigned slots by ``order``, and duplicate rows each get their own slot. A length
    that is null or outside 1 to ``capacity`` yields nulls. Other columns are passed through, so drop unneeded ones
    first; existing ``sequence_id`` and ``offset`` columns are overwritten. Empty input yields empty output.
    """
    length = when(col("length").between(1, capacity), col("length").cast("long"))
    row_id = monotonically_increasing_id().alias("row_id")
    indexed = materialize(
        chunks.select(row_id, length.alias("length"), struct("*").alias("row"))
    )
    # Sort and rank only the narrow key columns. Large columns such as the token IDs are joined back once, at the end.
    keys = indexed.select(
        "row_id", "length", struct(*(col("row")[name] for name in order)).alias("turn")
    )
    ranked = assign_ids(
        materialize(keys.dropna(subset="length")),
        "rank",
        -1,
        ["length", "turn", "row_id"],
    ).rows
    histogram = dict(ranked.groupBy("length").count().collect())

    slot_ranges = np.array(plan_slots(histogram, capacity), np.int64).reshape(
        -1, len(Slots._fields)
    )
    slots = chunks.sparkSession.createDataFrame(
        pa.table(dict(zip(Slots._fields, slot_ranges.T, strict=True)))
    )
    slot_index = col("rank") - col("first_rank")
    join_condition = (
        (col("length") == col("slot_length"))
        & (slot_index >= 0)
        & (slot_index < col("n_pieces"))
    )
    placement = struct(
        (
            col("first_sequence")
            + call_function("div", slot_index, col("per_sequence"))
        ).alias("sequence_id"),
        (col("first_offset") + slot_index % col("per_sequence") * col("length")).alias(
            "offset"
        ),
    )
    placement_col = unique_column_name(chunks, "place")
    placements = ranked.join(broadcast(slots), join_condition).select(
        "row_id", placement.alias("place")
    )
    packed = indexed.join(placements, "row_id", "left").select(
        "row.*", col("place").alias(placement_col)
    )
    return with_struct_fields(packed, col(placement_col)).drop(placement_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed chunks into ``(sequence_id, ids, offsets)`` rows.

    ``offsets`` holds each chunk's start position, for attention masks. A sequence has at most ``capacity`` chunks.
    Chunks with a null ``sequence_id`` are dropped, null ``ids`` add no tokens, and empty input yields empty output.
    """
    sequences = packed.dropna(subset="sequence_id").groupBy("sequence_id")
    ids = expr("listagg(ids) WITHIN GROUP (ORDER BY offset)")
    return sequences.agg(
        ids.alias("ids"), sort_array(collect_list("offset")).alias("offsets")
    )


class Slots(NamedTuple):
    """A rank range of equal-length chunks, assigned ``per_sequence`` at a time to consecutive sequences."""

    slot_length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _Bins(NamedTuple):
    """Consecutive sequences with the same chunk lengths, and therefore the same remaining capacity (``gap``)."""

    gap: int
    first: int
    count: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Compute slot ranges from a length histogram, for chunks ranked from 0 by ascending length.

    Each length opens or splits at most two groups of sequences, and a group holds fewer than
    ``sqrt(2 * capacity) + 2`` ranges. Plan size is therefore bounded by capacity: under 270,000 rows for 2,048 tokens.
    """
    plan = _PackingPlan(histogram, capacity)
    plan.match([length for length in sorted(histogram) if 3 * length > capacity])
    for length in sorted(histogram, reverse=True):
        plan.best_fit(length)
    return plan.slots


class _PackingPlan:
    def __init__(self, histogram: Mapping[int, int], capacity: int):
        lengths = sorted(histogram)
        self.slots: list[Slots] = []
        self._capacity = capacity
        self._left = Counter(histogram)
        self._end_rank = dict(
            zip(
                lengths,
                np.cumsum([histogram[n] for n in lengths]).tolist(),
                strict=True,
            )
        )
        self._by_gap: list[_Bins] = []
        self._n_sequences = 0

    def match(self, large_lengths: list[int]) -> None:
        """Place large chunks in new sequences, longest first, pairing each with the longest other one that fits."""
        remaining = self._left
        while large_lengths:
            longest = large_lengths[-1]
            n_candidates = len(large_lengths) - (remaining[longest] == 1)
            n_fitting = bisect_right(
                large_lengths, self._capacity - longest, hi=n_candidates
            )
            selected = Counter(
                [longest, large_lengths[n_fitting - 1]] if n_fitting else [longest]
            )
            bins = self._open(
                min(
                    remaining[length] // per_sequence
                    for length, per_sequence in selected.items()
                )
            )
            for length, per_sequence in selected.items():
                bins = self._fill(bins, length, per_sequence)
                if not remaining[length]:
                    del large_lengths[bisect_left(large_lengths, length)]
            insort(self._by_gap, bins)

    def best_fit(self, length: int) -> None:
        """Place each chunk of this length in the best-fit bin, which remains the best fit until it runs out of room."""
        while remaining := self._left[length]:
            index = bisect_left(self._by_gap, (length,))
            best_bins = self._by_gap.pop(index) if index < len(self._by_gap) else None
            per_sequence = min(
                remaining, (best_bins.gap if best_bins else self._capacity) // length
            )
            bins = best_bins or self._open(remaining // per_sequence)
            n_used = min(bins.count, remaining // per_sequence)
            insort(
                self._by_gap,
                self._fill(bins._replace(count=n_used), length, per_sequence),
            )
            if n_used < bins.count:
                insort(
                    self._by_gap,
                    _Bins(bins.gap, bins.first + n_used, bins.count - n_used),
                )

    def _open(self, count: int) -> _Bins:
        self._n_sequences += count
        return _Bins(self._capacity, self._n_sequences - count, count)

    def _fill(self, bins: _Bins, length: int, per_sequence: int) -> _Bins:
        first_rank = self._end_rank[length] - self._left[length]
        self.slots.append(
            Slots(
                length,
                first_rank,
                bins.count * per_sequence,
                bins.first,
                per_sequence,
                self._capacity - bins.gap,
            )
        )
        self._left[length] -= bins.count * per_sequence
        return bins._replace(gap=bins.gap - length * per_sequence)
