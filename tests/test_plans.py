"""Test skew-resistant algorithms against brute-force results and check the physical plans that use them."""

import random
import re
from datetime import date
from itertools import combinations, product

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from cardwright.model.tables import LEDGER
from cardwright.operators import integrity
from cardwright.operators.duplicates import (
    filter_duplicate_candidates,
    find_new_duplicate_pairs,
)
from cardwright.plans import basics
from cardwright.plans.components import connected_components
from cardwright.plans.numbering import assign_ids
from cardwright.plans.ordered import (
    SLICE,
    with_running_aggregates,
    last_before,
    max_before,
    running_sum,
    split_hot_keys,
)
from cardwright.plans.similarity import find_similar_text_pairs
from cardwright.queries.catalog import QUERIES
from cardwright.sources.extract import read_with_schema
from tests.brute_force import edit_distance, lowest_connected
from tests.builders import (
    at,
    block,
    collect_by_key,
    jobs_started,
    single_card_tables,
    physical_plan,
    posting,
    request,
    collect_rows,
    statement,
)


@pytest.fixture(scope="module")
def skewed():
    """Return ``(id, key, time, value)`` rows where 0 and null are hot keys and most values are null."""
    rng = random.Random(1)
    keys = [rng.choice([0, 0, None, rng.randint(1, 40)]) for _ in range(600)]
    return [
        (n, key, rng.randint(1, 5), rng.randint(-9, 9) if n % 37 == 0 else None)
        for n, key in enumerate(keys)
    ]


def test_hot_key_is_split_into_small_contiguous_slices(slicing_spark, skewed):
    df = slicing_spark.createDataFrame(
        skewed, "id long, key long, time long, value long"
    )
    split = split_hot_keys(df, df.select("key"))
    regular_rows = collect_rows(split.ordinary)
    hot_rows = collect_rows(split.sliced("key", "time", "id"))

    assert sorted(row["id"] for row in regular_rows + hot_rows) == list(
        range(len(skewed))
    )
    assert {row["key"] for row in hot_rows} == {0, None}
    slice_ids = [
        row[SLICE]
        for row in sorted(hot_rows, key=lambda row: (row["time"], row["id"]))
        if row["key"] == 0
    ]
    assert slice_ids == sorted(slice_ids)
    assert max(map(slice_ids.count, set(slice_ids))) <= 50


@pytest.mark.parametrize("sliced", [False, True])
def test_running_aggregates_match_with_and_without_slicing(
    spark, slicing_spark, skewed, sliced
):
    expected, values_by_key = {}, {}
    for row_id, key, _, value in sorted(skewed, key=lambda row: (row[2], row[0])):
        preceding = values_by_key.get(key, [])
        values_by_key[key] = preceding + [value] * (value is not None)
        expected[row_id] = (
            sum(values_by_key[key]) if values_by_key[key] else None,
            max(preceding, default=None),
            (preceding or [None])[-1],
        )

    df = (slicing_spark if sliced else spark).createDataFrame(
        skewed, "id long, key long, time long, value long"
    )
    value = col("value")
    aggregates = {
        "sum": running_sum(value),
        "max": max_before(value),
        "last": last_before(value),
    }
    result_df = with_running_aggregates(df, ["key"], ["time", "id"], **aggregates)
    assert collect_by_key(result_df, "id", "sum", "max", "last") == expected


def test_ids_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(0, 300, numPartitions=7)
    numbered = assign_ids(df, "new_id", 2**40, [desc("id")], where=col("id") % 3 != 0)

    eligible_ids = [row_id for row_id in reversed(range(300)) if row_id % 3]
    expected = dict.fromkeys(range(300)) | {
        row_id: 2**40 + rank for rank, row_id in enumerate(eligible_ids, 1)
    }
    assert numbered.rows.select(spark_partition_id()).distinct().count() > 1
    assert collect_by_key(numbered.rows, "id", "new_id") == expected
    assert numbered.last_id == 2**40 + 200


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1000 + i, 1200) for i in range(200)),
        *((rng.randint(2000, 2200), rng.randint(2000, 2200)) for _ in range(110)),
        (-5, -5),
    ]
    expected = {
        node: component
        for node, component in lowest_connected(edges).items()
        if node != component
    }
    assert (
        collect_by_key(
            connected_components(spark.createDataFrame(edges, "a long, b long")),
            "node",
            "component",
        )
        == expected
    )


def test_similarity_join_finds_all_pairs(spark):
    rng = random.Random(3)

    def add_typos(text):
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", "x", "😀"])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    short_texts = [
        "".join(letters)
        for length in range(6)
        for letters in product("ab", repeat=length)
    ]
    long_texts = [
        add_typos(text)
        for text in ("maria lopez", "ana paz", "abcdefghijklmnopqrstuvw")
        for _ in range(50)
    ]
    texts = sorted(set(short_texts + long_texts))
    expected = [
        (a, b, distance)
        for a, b in combinations(texts, 2)
        if (distance := edit_distance(a, b)) <= 2
    ]

    df = spark.createDataFrame(
        [(1, text) for text in short_texts + long_texts] + [(2, "ana paz")],
        "block int, text string",
    )
    actual = collect_rows(find_similar_text_pairs(df, "block", "text"))
    assert (
        sorted(
            (*sorted([row["text"], row["other"]]), row["distance"]) for row in actual
        )
        == expected
    )


def test_duplicate_burst_is_paired_across_tasks_without_losing_pairs(spark, extract):
    burst = [
        posting(transaction_id, authorization_code="SAME", created_at=at(10))
        for transaction_id in range(5000)
    ]
    pairs_df = find_new_duplicate_pairs(
        filter_duplicate_candidates(
            read_with_schema(spark, extract(card_transactions=burst), LEDGER)
        ),
        None,
    )
    pairs_per_task = [
        row["count"] for row in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(pairs_per_task) == 5000 * 4999 // 2
    assert len(pairs_per_task) > 2 and max(pairs_per_task) < sum(pairs_per_task) / 2


def test_foreign_key_check_scans_ledger_three_times(spark, sample_dir, monkeypatch):
    def record_plan_and_materialize(df):
        plans.append(physical_plan(df))
        return basics.materialize(df)

    plans = []
    monkeypatch.setattr(integrity, "materialize", record_plan_and_materialize)
    plans.append(physical_plan(QUERIES["check_foreign_keys"](spark, sample_dir)))
    assert (
        sum(
            "card_transactions.parquet" in node
            for plan in plans
            for node in find_plan_nodes(plan, "Scan")
        )
        == 3
    )


def find_plan_nodes(plan, name_pattern):
    """Return the descriptions of the nodes in a formatted plan whose names match ``name_pattern``."""
    return [
        node
        for node in plan.split("\n\n")
        if re.match(rf"\s*\(\d+\) .*({name_pattern})", node)
    ]


REPORTS = """
    realtime_balance credit_risk_live transaction_summary international_review travel_coverage authorize_independent
    validate_tokens statement_lines statement_reconciliation average_daily_balance over_limit_episodes balance_aging
    card_velocity impossible_travel blocked_card_activity top_merchants issuer_volume_rollup audit_sample check_deletes
""".split()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_unbounded_broadcasts_single_partitions_and_python_udfs_on_regular_rows(
    spark, sample_dir, name
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = physical_plan(QUERIES[name](session, sample_dir))
    for forbidden in ("Cartesian", "NestedLoop", "SinglePartition"):
        assert forbidden not in plan
    # Only ID sets whose size has been checked are broadcast.
    assert all(
        "Input [1]: [_wanted#" in node
        for node in find_plan_nodes(plan, "BroadcastExchange")
    )
    # Only long JSON strings that Spark failed to parse fall back to Python.
    assert all(
        "outlines(CASE WHEN ((octet_length(" in node
        for node in find_plan_nodes(plan, "Python|Arrow")
    )


@pytest.mark.parametrize(
    "name", ["statement_lines", "authorize_independent", "blocked_card_activity"]
)
def test_skew_join_splits_hot_key_when_broadcast_is_disabled(spark, extract, name):
    session = spark.newSession()
    for setting, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.files.maxPartitionBytes": "8k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }.items():
        session.conf.set(setting, value)
    extract_dir = extract(
        **single_card_tables(),
        card_blocks=[block(1)],
        account_statements=[statement(1, date(2024, 7, 1), 0)],
        card_transactions=[posting(transaction_id) for transaction_id in range(2000)],
        terminal_requests=[request(request_id) for request_id in range(2000)],
    )
    result_df = QUERIES[name](session, extract_dir)
    result_df.collect()
    assert "skew=true" in physical_plan(result_df)


def test_balances_prune_ledger_to_five_columns_and_push_down_filters(spark, sample_dir):
    plan = physical_plan(QUERIES["realtime_balance"](spark, sample_dir))
    scans = [
        node for node in find_plan_nodes(plan, "Scan") if "card_transactions" in node
    ]
    assert len(scans) == 2
    for scan in scans:
        assert "Output [5]" in scan
        assert "EqualTo(status,ACT)" in scan and "GreaterThanOrEqual(created_at" in scan


@pytest.mark.parametrize(
    ("name", "most_jobs"), [("authorize_sequential", 40), ("process_idempotent", 54)]
)
def test_payment_batch_counts_and_bounds_trigger_no_extra_jobs(
    spark, sample_dir, name, most_jobs
):
    with jobs_started(spark) as jobs:
        QUERIES[name](spark, sample_dir)
    assert 0 < len(jobs) <= most_jobs
