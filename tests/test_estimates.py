"""Estimates stay within their stated error of exact counts."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from cardwright.operators import estimates
from cardwright.queries import spending
from tests.builders import collect_by_key, collect_rows, stored_rows


def _group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def test_active_cards(data):
    active_rows = (
        row
        for row in stored_rows(data[1], "card_transactions")
        if row["status"] == "ACT"
    )
    daily_groups = _group_rows(
        active_rows, lambda row: (row["origin"], row["created_at"].date())
    )
    actual = collect_rows(spending.approx_active_cards(*data))

    assert {
        (row["origin"], row["activity_date"]): row["txn_count"] for row in actual
    } == {key: len(rows) for key, rows in daily_groups.items()}
    for row in actual:
        for window_days in (1, 30):
            window_keys = (
                (row["origin"], row["activity_date"] - timedelta(offset))
                for offset in range(window_days)
            )
            exact_count = len(
                {
                    txn["card_id"]
                    for key in window_keys
                    for txn in daily_groups.get(key, [])
                }
            )
            assert row[f"cards_{window_days}d"] == pytest.approx(
                exact_count, rel=0.05, abs=2
            )


def test_amount_quantiles(data):
    ledger = stored_rows(data[1], "card_transactions")
    purchases = (
        row
        for row in ledger
        if (row["transaction_type"], row["status"]) == ("PUR", "ACT")
    )
    groups = _group_rows(
        purchases, lambda row: (row["merchant_category"] or "UNKNOWN", row["currency"])
    )
    actual = collect_rows(spending.approx_amount_quantiles(*data))

    assert len(actual) == len(groups)
    for row in actual:
        amounts = [
            purchase["amount"] for purchase in groups[row["category"], row["currency"]]
        ]
        assert (row["txn_count"], row["max_amount"]) == (len(amounts), max(amounts))
        for column, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            assert row[column] in amounts
            assert (
                sum(amount < row[column] for amount in amounts)
                <= (quantile + 0.001) * len(amounts) + 1
            )
            assert (
                sum(amount <= row[column] for amount in amounts)
                >= (quantile - 0.001) * len(amounts) - 1
            )


def _assert_heavy_hitters(result_df, exact_counts):
    total = sum(exact_counts.values())
    reported = collect_by_key(result_df, "merchant", "estimated_count", "total_count")
    assert {
        name for name, count in exact_counts.items() if count >= 0.005 * total
    } <= set(reported)
    for name, (estimate, reported_total) in reported.items():
        assert exact_counts[name] >= 0.004 * total
        assert abs(estimate - exact_counts[name]) <= 0.001 * total
        assert reported_total == total


def test_heavy_hitters(data):
    purchases = (
        row
        for row in stored_rows(data[1], "card_transactions")
        if row["transaction_type"] == "PUR"
    )
    names = ((row["merchant_name"] or "").strip(" ").upper() for row in purchases)
    _assert_heavy_hitters(
        spending.heavy_hitter_merchants(*data), Counter(filter(None, names))
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    name = (
        when(bucket < 333, "GIANT")
        .when(bucket < 338, "JUST IN")
        .when(bucket < 341, "OUT")
        .otherwise(F.hex("id"))
    )
    purchase_columns = {"transaction_type": lit("PUR"), "merchant_name": name}
    ledger_df = spark.range(0, 300_000, numPartitions=5).withColumns(purchase_columns)
    exact_counts = collect_by_key(
        ledger_df.groupBy("merchant_name").count(), "merchant_name", "count"
    )
    _assert_heavy_hitters(estimates.heavy_hitter_merchants(ledger_df), exact_counts)


def _get_stratum(row):
    return row["created_at"].date().replace(day=1), row["transaction_type"]


def test_audit_sample_covers_every_stratum_uniformly(spark, sample_dir):
    strata = _group_rows(stored_rows(sample_dir, "card_transactions"), _get_stratum)
    sample = collect_by_key(
        spending.audit_sample(spark, sample_dir),
        "transaction_id",
        "stratum_rows",
        "weight",
    )

    for rows in strata.values():
        sample_size = min(len(rows), 50)
        stratum_sample = [
            sample[row["transaction_id"]]
            for row in rows
            if row["transaction_id"] in sample
        ]
        assert stratum_sample == [(len(rows), len(rows) / sample_size)] * sample_size
    large_strata = [rows for rows in strata.values() if len(rows) > 100]
    for column in ("created_at", "amount"):
        lower_halves = (
            sorted(rows, key=lambda row: row[column])[: len(rows) // 2]
            for rows in large_strata
        )
        lower_half_count = sum(
            row["transaction_id"] in sample for half in lower_halves for row in half
        )
        assert 0.4 <= lower_half_count / (50 * len(large_strata)) <= 0.6


def test_audit_sample_depends_on_seed_not_row_order(spark, sample_dir, extract):
    ledger = stored_rows(sample_dir, "card_transactions")
    shuffled_dir = extract(
        card_transactions=random.Random(0).sample(ledger, len(ledger))
    )

    def get_sampled_ids(data_dir, seed):
        return set(
            collect_by_key(
                spending.audit_sample(spark, data_dir, seed), "transaction_id", "weight"
            )
        )

    assert (
        get_sampled_ids(shuffled_dir, 1)
        == get_sampled_ids(sample_dir, 1)
        != get_sampled_ids(sample_dir, 2)
    )
