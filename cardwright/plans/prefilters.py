"""Scan-time prefilters that reduce a large table to the rows matching a batch of keys.

Prefiltering avoids shuffling entire tables for each batch. It has no false negatives but may have false positives,
so the downstream join must still match exactly. The size of the broadcast data is bounded.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    get,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from cardwright.plans.basics import (
    MAX_BROADCAST_IDS,
    materialize,
    materialize_with_metrics,
)

# Gives the Bloom filter a false positive rate of about 0.5%.
BLOOM_BITS_PER_KEY = 16
# Each page is one row of 64-bit words. The filter is capped at 64 MB; extra keys only raise the false positive rate.
PAGE_WORDS = 1024
MAX_BLOOM_PAGES = 8192

Prefilter = Callable[[DataFrame], DataFrame]
# Upper bound on the key count and, for numeric ids, the min and max if known.
IdStats = tuple[int, int | None, int | None]


def keep_all(table: DataFrame) -> DataFrame:
    return table


def id_stats_agg(ids: Column | str) -> Column:
    """Return an aggregate expression that computes ``IdStats`` for a numeric id column."""
    return struct(
        F.count(ids).alias("n"), F.min(ids).alias("lowest"), F.max(ids).alias("highest")
    )


def build_prefilter(keys: DataFrame, key_stats: IdStats | None = None) -> Prefilter:
    """Build a prefilter for rows that match a row of ``keys`` on all key columns. Null keys never match.

    Keys are counted first unless ``key_stats`` is provided. Small key sets are broadcast as 64-bit values and
    large ones as a Bloom filter. Numeric ids also add a min/max range predicate to the scan.
    """
    filter_df, join_condition, in_range = _build_membership_filter(keys, key_stats)
    return lambda table: table.where(in_range).join(
        broadcast(filter_df), join_condition, "left_semi"
    )


def split_by_prefilter(
    table: DataFrame, keys: DataFrame, key_stats: IdStats | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``table`` into possible matches for ``keys`` and definite non-matches, without shuffling it."""
    filter_df, join_condition, _ = _build_membership_filter(keys, key_stats)
    return tuple(
        table.join(broadcast(filter_df), join_condition, how)
        for how in ("left_semi", "left_anti")
    )


def _build_membership_filter(
    keys: DataFrame, key_stats: IdStats | None
) -> tuple[DataFrame, Column, Column]:
    """Return a bounded-size DataFrame, a join condition with no false negatives, and a scan predicate."""
    is_numeric_id = [dtype for _, dtype in keys.dtypes] == ["bigint"]
    join_key = (
        col(keys.columns[0])
        if is_numeric_id
        else xxhash64(*(col(name).try_cast(dtype) for name, dtype in keys.dtypes))
    )
    lookup_keys = keys.dropna().select(join_key.alias("_wanted"))
    count, min_id, max_id = (
        key_stats or lookup_keys.agg(id_stats_agg("_wanted")).first()[0]
    )
    in_range = (
        join_key.between(min_id, max_id)
        if is_numeric_id and min_id is not None
        else lit(count > 0)
    )
    if count > MAX_BROADCAST_IDS:
        # The keys may be mostly duplicates. Deduplicating requires a shuffle, so small batches skip it.
        lookup_keys, count = materialize_with_metrics(
            lookup_keys.distinct(), F.count("*")
        )
    if count > MAX_BROADCAST_IDS:
        return *_build_bloom_filter(lookup_keys, count, join_key.cast("long")), in_range
    return lookup_keys, join_key == col("_wanted"), in_range


def _build_bloom_filter(
    keys: DataFrame, count: int, probe: Column
) -> tuple[DataFrame, Column]:
    """Build a Bloom filter over ``count`` keys and return its pages and the join condition that tests ``probe``.

    All bits for a key are in one word (Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters", 2007), so
    the filter can be built with an aggregation and probed with a single lookup in a broadcast join.
    """
    n_pages = min(
        math.ceil(count * BLOOM_BITS_PER_KEY / 64 / PAGE_WORDS), MAX_BLOOM_PAGES
    )
    n_words = n_pages * PAGE_WORDS
    n_bits = min(max(round(64 * n_words / count / 2), 1), 6)

    def word_index(key: Column) -> Column:
        return pmod(xxhash64(key), lit(n_words))

    def bit_mask(key: Column) -> Column:
        positions = (
            shiftright(xxhash64(lit(1), key), 6 * n).bitwiseAND(63).cast("int")
            for n in range(n_bits)
        )
        return reduce(
            Column.bitwiseOR,
            (call_function("shiftleft", lit(1).cast("long"), pos) for pos in positions),
        )

    key_col = col(keys.columns[0])
    zero_words = keys.sparkSession.range(n_words).selectExpr("id AS word", "0L AS bits")
    words = (
        zero_words.union(keys.select(word_index(key_col), bit_mask(key_col)))
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
    )
    sorted_words = sort_array(collect_list(struct("word", "bits")))["bits"].alias(
        "_words"
    )
    pages = materialize(
        words.groupBy((col("word") % n_pages).alias("_page")).agg(sorted_words)
    )

    stored_word = get("_words", (word_index(probe) / n_pages).cast("int"))
    return pages, (word_index(probe) % n_pages == col("_page")) & (
        stored_word.bitwiseAND(bit_mask(probe)) == bit_mask(probe)
    )
