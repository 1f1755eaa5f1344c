"""Near-duplicate document detection using SimHash and an inverted index over fingerprint bytes.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. The index maps each
(position, byte) to a posting list of fingerprints. Fingerprints in the same list form candidate pairs. Pairs with
too few matching bytes are pruned, and the rest are verified by exact Hamming distance.

A byte has only 256 values, so oversized lists are split recursively on additional positions. A pair's k-th matching
byte is among the first ``k + d`` positions, so splitting misses no pairs, and each is emitted from exactly one list.
Exact duplicates share a fingerprint and are indexed once. Only fingerprints and ids are shuffled.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from cardwright.errors import ConfigurationError
from cardwright.llm.batches import (
    reduce_rows,
    shingle_spans,
    split_runs,
    text_of,
    with_computed_columns,
)
from cardwright.llm.groups import with_connected_components
from cardwright.plans.basics import (
    join_skewed,
    materialize,
    materialize_with_metrics,
    union_all,
)
from cardwright.plans.prefilters import split_by_prefilter

HASH_SEED = 42
N_BYTES = 8
# Posting lists above this size are split. If no positions remain to split on, they are compared in tiles of this size.
POSTING_LIST_ROWS = 128
_SHINGLE_BATCH_SIZE = 1 << 18
_POSTING_LIST_KEY = ["positions", "bytes"]


def with_fingerprints(
    docs: DataFrame, text: str = "text", shingle_words: int = 3
) -> DataFrame:
    """Add ``fingerprint``, a signed 64-bit SimHash of the bits set in more than half of the shingles' XXH64 hashes.

    Shingles are ASCII-lowercased word n-grams, including duplicates. A text shorter than ``shingle_words`` is a
    single shingle. Null text or text without words has fingerprint zero. Other columns are preserved, and an
    existing ``fingerprint`` column is overwritten.
    """

    def compute_fingerprints(texts: pa.Array):
        hashes, counts = _hash_shingles(texts, shingle_words)
        fingerprints = np.zeros(len(texts), np.uint64)
        for bit in range(64):
            fingerprints |= (
                2 * reduce_rows(hashes >> bit & 1, counts) > counts
            ).astype(np.uint64) << bit
        return [fingerprints.view(np.int64)]

    return with_computed_columns(
        docs, text_of(text), "fingerprint long", compute_fingerprints
    )


def find_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Return ``(key, fingerprint, component_id)`` per row, identifying each connected component by its lowest key.

    Fingerprints within Hamming distance ``max_distance`` are connected, so all texts without words form one
    component. Duplicate rows are treated like any other duplicate. ``component_id`` is null only if every key in the
    component is null. Other columns are not read. Empty input returns an empty DataFrame.
    """
    grouped = _group_rows(docs, key, text, shingle_words, max_distance)
    return grouped.select(
        col("row.key").alias(key),
        "fingerprint",
        col("group_first.key").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Deduplicate to exactly one row per ``find_near_duplicates`` component, preserving all columns.

    The row with the lowest key is kept. Ties between rows with the same key and text are broken arbitrarily. Text is
    shuffled only for rows that are candidates for removal.
    """
    grouped = _group_rows(docs, key, text, shingle_words, max_distance)
    row_counts = grouped.groupBy(
        "row", (col("row") != col("group_first")).alias("loses")
    ).count()
    duplicates, n_duplicates = materialize_with_metrics(
        row_counts.where("loses OR count > 1"), count("*")
    )
    keyed_docs = docs.select(
        _row_identity(key, text).alias("row"), struct("*").alias("whole")
    )
    candidates, passthrough = split_by_prefilter(
        keyed_docs, duplicates.select("row"), (n_duplicates, None, None)
    )
    deduplicated = join_skewed(
        candidates, duplicates.where("loses"), "row", "left_anti"
    ).dropDuplicates(["row"])
    return passthrough.union(deduplicated).select("whole.*")


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 2,
    max_list_size: int = POSTING_LIST_ROWS,
) -> DataFrame:
    """Return one ``(low, high)`` edge per pair of distinct ``fingerprint`` values within ``max_distance`` bits."""
    if not 0 <= max_distance < N_BYTES:
        raise ConfigurationError(
            f"The bit distance must be from 0 to {N_BYTES - 1}, so that some byte is shared."
        )
    postings = _build_posting_lists(fingerprints, max_distance, max_list_size)
    n_tiles = ceil(col("size") / max_list_size)
    value = col("fingerprint")
    left = postings.select(
        *_POSTING_LIST_KEY,
        value.alias("low"),
        "next",
        pmod(xxhash64(value), n_tiles).alias("tile"),
    )
    right = postings.select(
        *_POSTING_LIST_KEY,
        value.alias("high"),
        explode(sequence(lit(0), n_tiles - 1)).alias("tile"),
    )

    diff_bits = col("low").bitwiseXOR(col("high"))
    match_mask = sum(
        when(_extract_byte(diff_bits, lit(pos)) == 0, 1 << pos).otherwise(0)
        for pos in range(N_BYTES)
    )
    return (
        left.join(right, [*_POSTING_LIST_KEY, "tile"])
        .where(col("low") < col("high"))
        .where(bit_count(match_mask) >= N_BYTES - max_distance)
        .where(match_mask % _bit_mask(col("next")) == col("positions"))
        .where(bit_count(diff_bits) <= max_distance)
        .select("low", "high")
    )


def _build_posting_lists(
    fingerprints: DataFrame, max_distance: int, max_list_size: int
) -> DataFrame:
    """Return the postings of every list with at least two entries, along with the list's ``size``.

    Each list is keyed by a ``positions`` bitmask and the ``bytes`` at those positions. ``next`` is the position
    after the last one in the key.
    """
    n_fingerprints = fingerprints.count()
    min_matches = N_BYTES - max_distance
    postings = fingerprints.selectExpr(
        "fingerprint", "0 AS positions", "0L AS bytes", "0 AS next"
    )
    final_postings = []
    for depth in range(1, min_matches + 1):
        pos = col("at")
        postings = postings.withColumn(
            "at", explode(sequence("next", lit(depth + max_distance - 1)))
        ).select(
            "fingerprint",
            (col("positions") + _bit_mask(pos)).alias("positions"),
            shiftleft("bytes", 8)
            .bitwiseOR(_extract_byte(col("fingerprint"), pos))
            .alias("bytes"),
            (pos + 1).alias("next"),
        )
        if depth < min_matches and n_fingerprints > max_list_size * 256**depth:
            # The average list already exceeds the limit, so split again without computing list sizes.
            continue
        list_sizes = (
            postings.groupBy(*_POSTING_LIST_KEY)
            .agg(count("*").alias("size"))
            .where(col("size") > 1)
        )
        postings_with_size = materialize(
            join_skewed(postings, list_sizes, _POSTING_LIST_KEY)
        )
        needs_split = (col("size") > max_list_size) & lit(depth < min_matches)
        final_postings.append(postings_with_size.where(~needs_split))
        postings = postings_with_size.where(needs_split)
        if postings.isEmpty():
            break
    return union_all(final_postings)


def _group_rows(
    docs: DataFrame, key: str, text: str, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's identifier (``row``), ``fingerprint`` and lowest identifier in its connected component."""
    texts = docs.select(_row_identity(key, text).alias("row"), col(text).alias("text"))
    rows = materialize(with_fingerprints(texts, "text", shingle_words).drop("text"))
    nodes = materialize(rows.groupBy("fingerprint").agg(F.min("row").alias("first")))
    components = with_connected_components(
        nodes.withColumnRenamed("fingerprint", "node"),
        link_fingerprints(nodes, max_distance),
    )
    return join_skewed(
        rows,
        components.select(col("node").alias("fingerprint"), "group_first"),
        "fingerprint",
    )


def _row_identity(key: str, text: str) -> Column:
    """Build a row identifier that sorts by key, nulls last, with a text hash as the tiebreaker."""
    return struct(
        col(key).isNull().alias("unnamed"),
        col(key).alias("key"),
        xxhash64(text).alias("content"),
    )


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    words, lengths = split_runs(pc.ascii_lower(texts))
    starts, widths, counts = shingle_spans(lengths, shingle_words)
    hashes = np.empty(len(starts), np.uint64)
    separator = pa.scalar(" ", words.type)
    for offset in range(0, len(starts), _SHINGLE_BATCH_SIZE):
        batch = slice(offset, offset + _SHINGLE_BATCH_SIZE)
        columns = [
            words.take(pa.array(starts[batch] + i, mask=widths[batch] <= i))
            for i in range(shingle_words)
        ]
        shingles = pc.binary_join_element_wise(
            *columns, separator, null_handling="skip"
        ).cast(pa.large_binary())
        digests = map(
            xxhash.xxh64_intdigest,
            shingles.to_numpy(zero_copy_only=False),
            repeat(HASH_SEED),
        )
        hashes[batch] = np.fromiter(digests, np.uint64, len(shingles))
    return hashes, counts


def _extract_byte(value: Column, position: Column) -> Column:
    return call_function("shiftrightunsigned", value, 8 * position).bitwiseAND(0xFF)


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1), position)
