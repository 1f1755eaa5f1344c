"""Test fraud risk propagation against brute force and check its shuffle size. All purchases are synthetic."""

import random
import re
from statistics import fmean

import pytest

from cardwright.model.tables import CARD_BLOCKS, LEDGER
from cardwright.operators.fraud import propagate_fraud_risk
from tests.builders import block, collect_by_key, create_df, physical_plan, posting


def test_iterations_shuffle_per_node_sums_instead_of_per_edge_rows(spark):
    session = spark.newSession()
    nodes_per_side = 20 * spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", nodes_per_side)
    all_pairs_df = session.range(nodes_per_side * nodes_per_side).selectExpr(
        f"id DIV {nodes_per_side} AS card_id",
        f"concat('SHOP ', id % {nodes_per_side}) AS merchant_name",
        "'PUR' AS transaction_type",
        "'ACT' AS status",
        "timestamp_seconds(id) AS created_at",
    )
    blocks_df = create_df(session, CARD_BLOCKS, [block(1, blocked_by="FRAUD_DESK")])
    scores_df = propagate_fraud_risk(all_pairs_df, blocks_df, steps=2)
    assert sum(row.risk_score for row in scores_df.collect()) == pytest.approx(1)
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", physical_plan(scores_df)
    )
    assert max(map(float, shuffle_row_counts)) <= nodes_per_side * nodes_per_side / 10


def test_splitting_hub_adjacency_lists_preserves_all_neighbours(spark, monkeypatch):
    monkeypatch.setattr("cardwright.plans.neighbours.LIST_SIZE", 3)
    monkeypatch.setattr("cardwright.plans.neighbours.MAX_BROADCAST_IDS", 1)
    rng, flagged_ids = random.Random(5), {0, 7, 99}
    purchases = [(rng.randrange(40), f"SHOP {rng.randrange(20)}") for _ in range(80)]
    purchases += [(card_id, "MALL") for card_id in range(30)] + [
        (3, f"SHOP {i}") for i in range(25)
    ]
    card_merchants = {
        card_id: {name for other_id, name in purchases if other_id == card_id}
        for card_id, _ in purchases
    }
    expected = {card_id: float(card_id in flagged_ids) for card_id in card_merchants}
    for _ in range(10):
        merchant_scores = {
            name: fmean(
                expected[c] for c in card_merchants if name in card_merchants[c]
            )
            for _, name in purchases
        }
        expected = {
            c: 0.15 * (c in flagged_ids)
            + 0.85 * fmean(merchant_scores[name] for name in card_merchants[c])
            for c in card_merchants
        }

    ledger = [
        posting(n, card_id=card_id, merchant_name=name)
        for n, (card_id, name) in enumerate(purchases * 2)
    ]
    blocks = [
        block(card_id, card_id, blocked_by="FRAUD_DESK") for card_id in flagged_ids
    ]
    scores_df = propagate_fraud_risk(
        create_df(spark, LEDGER, ledger), create_df(spark, CARD_BLOCKS, blocks)
    )
    assert collect_by_key(
        scores_df, "card_id", "flagged", "merchant_count", "risk_score"
    ) == {
        c: (
            c in flagged_ids,
            len(card_merchants[c]),
            pytest.approx(expected[c], abs=1e-12),
        )
        for c in card_merchants
    }


def test_ledger_without_purchases_returns_no_scores(spark):
    ledger_df = create_df(spark, LEDGER, [])
    blocks_df = create_df(spark, CARD_BLOCKS, [block(1, blocked_by="FRAUD_DESK")])
    assert propagate_fraud_risk(ledger_df, blocks_df).isEmpty()
