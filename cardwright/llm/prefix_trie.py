"""Build a trie of conversation prefixes and compute the tokens saved by training on each shared prefix only once.

A node is a distinct sequence of leading turns. Its ID is a 128-bit digest: the XOR of one truncated SHA-256 hash
per turn, computed over the turn's depth, role and text. This is a running aggregate, so even a single very long
conversation is processed in parallel slices, and text is never shuffled. Subtree aggregates come from a centroid
decomposition of the parent edges (``centroid_rollup``).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    length,
    lit,
    lpad,
    sha2,
    substring,
    unhex,
    when,
)

from cardwright.llm.batches import text_of
from cardwright.llm.centroid_rollup import TASK_NODES, subtree_totals
from cardwright.plans.basics import join_skewed, materialize, union_all
from cardwright.plans.ordered import (
    RunningAggregate,
    with_running_aggregates,
    running_sum,
)

_HASH_HALVES = ("high", "low")


class PrefixTrie(NamedTuple):
    """A trie with one ``nodes`` row per prefix and one ``(conv_id, node)`` row in ``endings`` per conversation end.

    The columns of ``nodes`` are:

    * ``node`` and ``parent``: digests; ``parent`` is null for the root
    * ``depth``: the number of turns in the prefix
    * ``conv_id`` and ``parent_conv_id``: the minimum conversation ID with this prefix and with the parent prefix
    * ``n_convs`` and ``n_children``: the number of conversations with this prefix and of distinct next turns
    * ``n_tokens``: the token count of the last turn
    * ``n_leaves``: the number of leaves in the node's subtree, which includes the node itself
    * ``saved_tokens``: the sum of ``(n_convs - 1) * n_tokens`` over that subtree
    """

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    n_tokens: Column | None = None,
    task_nodes: int = TASK_NODES,
) -> PrefixTrie:
    """Build a prefix trie from ``(conv_id, turn, role, text)`` rows, with an empty root at depth 0.

    ``conversations`` may supply additional ``conv_id`` values; a conversation without turns ends at the root.
    ``n_tokens`` is the size of a turn, by default its text length in code points. If identical turns have different
    sizes, the maximum is used.

    Turns are ordered by ``turn`` with nulls first, breaking ties by a hash of role and text. Duplicate rows count as
    separate turns. A null role or text is treated as empty and a null size as 0. Texts are compared in full regardless
    of length. Rows with a null ``conv_id`` are dropped and other columns are ignored. If there are no conversations,
    the trie has no nodes, not even a root.
    """
    prefix_rows = materialize(
        _build_prefix_rows(
            turns,
            conversations,
            length(text_of("text")) if n_tokens is None else n_tokens,
        )
    )
    prefixes = materialize(
        prefix_rows.groupBy("node", "parent", "depth").agg(
            F.min("conv_id").alias("conv_id"),
            count("*").alias("n_convs"),
            F.max("n_tokens").alias("n_tokens"),
            # The number of prefix rows at or below a node gives a subtree weight without needing a rollup.
            F.sum(col("turns_left") + 1).alias("weight"),
        )
    )
    child_counts = prefixes.groupBy(col("parent").alias("node")).agg(
        count("*").alias("n_children")
    )
    prefixes = prefixes.join(child_counts, "node", "left").fillna(0, ["n_children"])

    node_metrics = {
        "n_leaves": (col("n_children") == 0).cast("long"),
        "saved_tokens": (col("n_convs") - 1) * col("n_tokens"),
    }
    forest, walks = (
        df.withColumnRenamed("conv_id", "walk")
        for df in (prefixes.withColumns(node_metrics), prefix_rows)
    )
    totals = subtree_totals(
        forest, walks.select("walk", "parent", "node"), list(node_metrics), task_nodes
    )

    parents = prefixes.select(
        col("node").alias("parent"), col("conv_id").alias("parent_conv_id")
    )
    nodes = join_skewed(
        prefixes.join(totals, "node"), parents, "parent", "left"
    ).select(
        "node",
        "parent",
        "depth",
        "conv_id",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_tokens",
        *node_metrics,
    )
    return PrefixTrie(
        nodes, prefix_rows.where(col("turns_left") == 0).select("conv_id", "node")
    )


def _build_prefix_rows(
    turns: DataFrame, conversations: DataFrame | None, n_tokens: Column
) -> DataFrame:
    """Return one row per conversation and prefix, including the empty prefix."""
    content = concat_ws(":", length(text_of("role")), text_of("role"), text_of("text"))
    hashed_turns = materialize(
        turns.select(
            "conv_id",
            "turn",
            lit(1).alias("descends"),
            unhex(sha2(content, 256)).alias("content"),
            coalesce(n_tokens.cast("long"), lit(0)).alias("n_tokens"),
        )
    )
    conversation_rows = (
        hashed_turns
        if conversations is None
        else union_all([hashed_turns, conversations.select("conv_id")])
    )
    root_rows = conversation_rows.groupBy("conv_id").agg(
        count("descends").alias("n_turns")
    )
    rows = (
        union_all([root_rows, hashed_turns])
        .dropna(subset="conv_id")
        .fillna(0, ["descends", "n_tokens"])
    )

    keys = hashed_turns.select("conv_id")
    depth_increment = col("descends")
    count_aggs = {
        "depth": running_sum(depth_increment),
        "turns_left": running_sum(coalesce("n_turns", -depth_increment)),
    }
    numbered = with_running_aggregates(
        rows, ["conv_id"], ["descends", "turn", "content"], keys, **count_aggs
    )
    digest = sha2(concat("content", col("depth").cast("string").cast("binary")), 256)
    turn_digests = numbered.select(
        "conv_id", "depth", "turns_left", "n_tokens", digest.alias("digest")
    ).withColumns(
        {
            half: when(col("depth") > 0, _hex_to_long("digest", index)).otherwise(0)
            for index, half in enumerate(_HASH_HALVES)
        }
    )
    xor_aggs = {f"{half}_so_far": _running_xor(col(half)) for half in _HASH_HALVES}
    parent_halves = (
        col(f"{half}_so_far").bitwiseXOR(col(half)) for half in _HASH_HALVES
    )
    return with_running_aggregates(
        turn_digests.drop("digest"), ["conv_id"], ["depth"], keys, **xor_aggs
    ).select(
        "conv_id",
        "depth",
        "turns_left",
        "n_tokens",
        _longs_to_bytes(*map(col, xor_aggs)).alias("node"),
        when(col("depth") > 0, _longs_to_bytes(*parent_halves)).alias("parent"),
    )


def _running_xor(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value,
        True,
        bit_xor,
        lambda v, _: bit_xor(v),
        lambda a, b: coalesce(a.bitwiseXOR(b), b),
    )


def _hex_to_long(hex_col: str, index: int) -> Column:
    """Parse the 64-bit word at ``index`` in a hex string column as a signed long."""
    return conv(substring(hex_col, 16 * index + 1, 16), 16, -10).cast("long")


def _longs_to_bytes(*words: Column) -> Column:
    return concat(*(unhex(lpad(F.hex(word), 16, "0")) for word in words))
