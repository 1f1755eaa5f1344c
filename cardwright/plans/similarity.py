"""Similarity self-join that finds all string pairs within edit distance 2 without a cross join.

The shorter string of a pair is split into segments. Two edits affect at most two segments, so the strings
are equal once those two are deleted. Each string is indexed by a hash of every two-segment deletion, and
probes the index with every length change that edits could cause in those segments. Only strings that share
a deletion hash, which covers most of their characters, are compared. There are no false negatives.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    inline,
    length,
    levenshtein,
    lit,
    substr,
    xxhash64,
)

from cardwright.plans.basics import join_skewed

MAX_EDIT_DISTANCE = 2
_NUM_SEGMENTS = 5

# Per deletion: the two segment indexes, the length delta of the first segment, and the total delta of both.
_CUT_COLUMNS = ("_first", "_second", "_first_gain", "_gain")


def find_similar_text_pairs(df: DataFrame, block_col: str, text_col: str) -> DataFrame:
    """Return ``(block_col, text_col, other, distance)`` once per pair of similar but unequal strings in a block."""
    texts = df.select(block_col, text_col).distinct()
    candidate_blocks = texts.groupBy(block_col).count().where("count > 1")
    # Each string is about to explode into many rows, so partitions must not be sized by the current data volume.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = join_skewed(texts, candidate_blocks, block_col, "left_semi").repartition(
        num_partitions, block_col, text_col
    )
    length_deltas = [
        (first, second)
        for first, second in product(
            range(-MAX_EDIT_DISTANCE, MAX_EDIT_DISTANCE + 1), repeat=2
        )
        if first + second >= 0 and abs(first) + abs(second) <= MAX_EDIT_DISTANCE
    ]
    longer = _with_deletion_hashes(texts, text_col, length_deltas)
    shorter = _with_deletion_hashes(texts, text_col, [(0, 0)]).withColumnRenamed(
        text_col, "other"
    )
    return (
        # Spark's size estimate ignores the exploded rows, so hint a sort-merge join to prevent a broadcast.
        longer.join(shorter.hint("merge"), [block_col, "remainder"])
        .where((length(text_col) > length("other")) | (col(text_col) > col("other")))
        .select(
            block_col,
            text_col,
            "other",
            levenshtein(text_col, "other", MAX_EDIT_DISTANCE).alias("distance"),
        )
        .where(col("distance") > 0)
        .distinct()
    )


def _with_deletion_hashes(
    texts: DataFrame, text_col: str, length_deltas: list[tuple[int, int]]
) -> DataFrame:
    """Hash each string with two segments deleted, emitting one row per segment pair and pair of length deltas."""
    deletions_sql = ", ".join(
        f"struct({first}, {second}, {first_delta}, {first_delta + second_delta})"
        for first, second in combinations(range(_NUM_SEGMENTS), 2)
        for first_delta, second_delta in length_deltas
    )
    first, second, first_delta, total_delta = map(col, _CUT_COLUMNS)
    base_length = length(text_col) - total_delta

    def slice_segments(start: Column, stop: Column, offset: Column) -> Column:
        begin, end = (
            (base_length * segment / _NUM_SEGMENTS).cast("int")
            for segment in (start, stop)
        )
        return substr(col(text_col), begin + offset + 1, end - begin)

    substrings = (
        slice_segments(lit(0), first, offset=lit(0)),
        slice_segments(first + 1, second, offset=first_delta),
        slice_segments(second + 1, lit(_NUM_SEGMENTS), offset=total_delta),
    )
    exploded = texts.select(
        "*", inline(expr(f"array({deletions_sql})")).alias(*_CUT_COLUMNS)
    )
    return exploded.select(
        *texts.columns,
        xxhash64(base_length, first, second, *substrings).alias("remainder"),
    )
