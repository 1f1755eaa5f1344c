"""Test the prefix trie against a dictionary-based reference implementation. All chat turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from cardwright.llm import centroid_rollup
from cardwright.llm.digests import digest_members
from cardwright.llm.prefix_trie import build_prefix_trie
from tests.builders import collect_by_key, collect_tuples

TRIE_COLUMNS = [
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
]
TURNS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def make_turns_df(spark, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(TURNS_SCHEMA.names, row)) for row in rows], TURNS_SCHEMA
        )
    )


def make_shuffled_turns_df(spark, conversations):
    rows = [
        (conv_id, turn_index, *turn)
        for conv_id, turns in conversations.items()
        for turn_index, turn in enumerate(turns)
    ]
    return make_turns_df(spark, random.Random(0).sample(rows, len(rows)))


def reference_trie(conversations):
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(prefix[:-1] for prefix in members if prefix)
    leaf_counts = Counter()
    saved_tokens = Counter()
    for prefix, conv_ids in members.items():
        for depth in range(len(prefix) + 1):
            leaf_counts[prefix[:depth]] += not child_counts[prefix]
            saved_tokens[prefix[:depth]] += (
                (len(conv_ids) - 1) * len(prefix[-1][1]) if prefix else 0
            )
    return {
        (
            conv_ids[0],
            len(p),
            members[p[:-1]][0] if p else None,
            len(conv_ids),
            child_counts[p],
            leaf_counts[p],
            saved_tokens[p],
        )
        for p, conv_ids in members.items()
    }


def make_branching_conversations(seed, count):
    """Generate conversations that each extend a prefix of an earlier one. A third of them are identical."""
    rng = random.Random(seed)
    conversations = {0: [("user", f"step {depth}") for depth in range(70)]}
    for conv_id in range(1, count):
        base_turns = conversations[rng.randrange(conv_id)]
        new_turns = [
            (rng.choice(["user", "assistant"]), rng.choice(["", "hi", "é😀"]))
            for _ in range(rng.randrange(4))
        ]
        conversations[conv_id] = (
            base_turns[: rng.randint(0, len(base_turns))] + new_turns
            if conv_id % 3
            else conversations[0][:5]
        )
    return conversations


@pytest.mark.parametrize("task_nodes", [6, 1024])
def test_trie_matches_reference_regardless_of_task_size(slicing_spark, task_nodes):
    conversations = {
        **make_branching_conversations(task_nodes, 90),
        -5: [],
        200: [("user", "alone")],
    }
    conv_ids_df = slicing_spark.createDataFrame(
        pa.table({"conv_id": list(conversations)})
    )
    trie = build_prefix_trie(
        make_shuffled_turns_df(slicing_spark, conversations),
        conv_ids_df,
        task_nodes=task_nodes,
    )
    assert collect_tuples(trie.nodes, *TRIE_COLUMNS) == reference_trie(conversations)
    depths = collect_by_key(
        trie.endings.join(trie.nodes.select("node", "depth"), "node"),
        "conv_id",
        "depth",
    )
    assert depths == {conv_id: len(turns) for conv_id, turns in conversations.items()}


def test_long_conversation_is_halved_at_each_split_level(spark, monkeypatch):
    split_calls = []
    original_split = centroid_rollup._split
    monkeypatch.setattr(
        centroid_rollup,
        "_split",
        lambda *args: split_calls.append(1) or original_split(*args),
    )
    turns_df = spark.range(24_000).selectExpr(
        "id % 2 AS conv_id", "id div 2 AS turn", "'user' AS role", "'again' AS text"
    )
    nodes_df = build_prefix_trie(turns_df, task_nodes=1600).nodes
    assert collect_tuples(nodes_df, "depth", "n_leaves", "saved_tokens") == {
        (depth, 1, 5 * min(12_001 - depth, 12_000)) for depth in range(12_001)
    }
    assert len(split_calls) == 3


def test_handles_nulls_ties_duplicates_long_texts_and_column_collisions(spark):
    long_text = "x" * 2_000_000
    rows = [
        *[(1, 5, "user", long_text), (1, None, None, None)],
        *[(2, -1, "", ""), (2, 0, "user", long_text), (2, 0, "user", long_text)],
        *[(3, 0, "", ""), (3, 1, "user", long_text + "y")],
        *[(4, 0, "a", "bc"), (4, 0, "de", "fg"), (5, 7, "de", "fg"), (5, 7, "a", "bc")],
        *[(6, 0, "ab", "c"), (None, 0, "user", "nobody's")],
    ]
    colliding_df = make_turns_df(spark, rows).withColumns(
        {name: lit("x") for name in ("node", "depth", "n_tokens")}
    )
    empty_turn = ("", "")
    long_turn = ("user", long_text)
    tied_turns = [("a", "bc"), ("de", "fg")]
    expected = {
        1: [empty_turn, long_turn],
        2: [empty_turn, long_turn, long_turn],
        3: [empty_turn, ("user", long_text + "y")],
        4: tied_turns,
        5: tied_turns,
    }
    assert collect_tuples(
        build_prefix_trie(colliding_df).nodes, *TRIE_COLUMNS
    ) == reference_trie({**expected, 6: [("ab", "c")]})


def test_accepts_custom_token_count_column(spark):
    turns_df = make_shuffled_turns_df(
        spark,
        {conv_id: [("user", "hello"), ("assistant", "hi")] for conv_id in range(3)},
    )
    nodes_df = build_prefix_trie(
        turns_df, n_tokens=when(col("role") == "user", 10)
    ).nodes
    assert collect_by_key(nodes_df, "depth", "saved_tokens") == {0: 20, 1: 20, 2: 0}


def test_empty_input_produces_no_nodes(spark):
    trie = build_prefix_trie(make_turns_df(spark, []))
    assert (
        trie.nodes.isEmpty()
        and digest_members(trie.endings, "node", "conv_id").isEmpty()
    )


def test_large_group_is_hashed_in_chunks(spark):
    df = (
        spark.range(-20, 300)
        .selectExpr("IF(id % 3 = 0, 0, id % 7) AS kind", "id")
        .repartition(3)
    )
    groups = defaultdict(list)
    for kind, member_id in sorted(df.collect()):
        groups[kind].append(str(member_id))
    expected = {
        kind: hashlib.sha256(",".join(member_ids).encode()).hexdigest()
        for kind, member_ids in groups.items()
    }
    assert (
        collect_by_key(digest_members(df, "kind", "id", run_ids=8), "kind", "sha256")
        == expected
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(1, 50), st.integers(-9, 9)),
        min_size=1,
        max_size=60,
    )
)
def test_local_rollup_matches_bottom_up_sum(nodes):
    parents = np.array(
        [max(index - 1 - offset, -1) for index, (offset, _, _) in enumerate(nodes)]
    )
    totals = np.array([node[1:] for node in nodes])
    values = totals.copy()
    for index in np.flatnonzero(parents >= 0)[::-1]:
        totals[parents[index]] += totals[index]
    assert np.array_equal(
        centroid_rollup.roll_up(parents, totals[:, 0], values), totals
    )
