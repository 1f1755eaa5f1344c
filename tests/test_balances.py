"""Test balances, statements and risk bands against hand-calculated examples."""

from datetime import date, datetime
from decimal import Decimal

from cardwright.jobs import closing
from cardwright.model.tables import STATEMENTS
from cardwright.queries import balances, risk, spending
from cardwright.sources.warehouse import create_scratch_warehouse
from tests.builders import (
    account,
    collect_by_key,
    card,
    posting,
    collect_rows,
    statement,
)


def test_balance_is_latest_statement_plus_postings_after_midnight_cutoff(
    spark, extract
):
    input_dir = extract(
        accounts=[account(1), account(2), account(3), account(4)],
        account_statements=[
            statement(1, date(2024, 5, 10), 999),
            statement(2, date(2024, 6, 10), 777),
            statement(3, date(2024, 6, 10), 100),
            statement(4, date(2025, 1, 1), 5, account_id=2),
        ],
        card_transactions=[
            posting(1, 1000, created_at=datetime(2024, 6, 10)),
            posting(2, 40, created_at=datetime(2024, 6, 10, 0, 0, 0, 1)),
            posting(3, 20, "WIT", currency="EUR"),
            posting(4, 8, "PAY"),
            posting(5, 4, "REV"),
            posting(6, 1000, "ADJ"),
            posting(7, 1000, status="CAN"),
            posting(8, 1000, account_id=2),
            posting(9, 3, account_id=3),
        ],
    )
    actual = collect_by_key(
        balances.realtime_balance(spark, input_dir), "account_id", "current_balance"
    )
    assert actual == {1: 148, 2: 5, 3: 3, 4: 0}


def test_live_and_snapshot_risk_differ_at_ninety_percent_and_on_inactive_cards(
    spark, extract
):
    debts = {1: "6999.49", 2: "6999.50", 3: "9000.00", 4: "9000.50", 5: "9500.00"}
    input_dir = extract(
        accounts=[account(account_id, 10_000) for account_id in debts],
        cards=[
            card(account_id, account_id, status="BLO" if account_id == 5 else "ACT")
            for account_id in debts
        ],
        card_transactions=[
            posting(account_id, debt, account_id=account_id)
            for account_id, debt in debts.items()
        ],
    )
    assert collect_by_key(
        risk.credit_risk_live(spark, input_dir), "card_id", "usage_percent", "risk"
    ) == {
        2: (70, "MEDIUM"),
        3: (90, "MEDIUM"),
        4: (Decimal("90.01"), "HIGH"),
        5: (95, "HIGH"),
    }
    ordered_risk_levels = [
        (row["card_id"], row["risk_level"])
        for row in collect_rows(risk.credit_risk_snapshot(spark, input_dir))
    ]
    assert ordered_risk_levels == [(4, "HIGH"), (3, "HIGH"), (2, "MEDIUM")]


def test_card_with_only_a_reversal_has_null_totals(spark, extract):
    input_dir = extract(
        cards=[card(1), card(2)], card_transactions=[posting(1, kind="REV")]
    )
    summary_df = spending.transaction_summary(spark, input_dir)
    assert collect_by_key(
        summary_df, "card_id", "txn_count", "debit_total", "payment_total"
    ) == {1: (1, None, None)}


def test_closing_statements_preserves_balances(spark, awkward_dir):
    warehouse = create_scratch_warehouse(spark, awkward_dir)
    before = warehouse.tables()
    closing.close_statements(warehouse, datetime(2024, 7, 1))
    after = warehouse.tables()

    assert after.read(STATEMENTS).count() > before.read(STATEMENTS).count()
    old_balances, new_balances = (
        collect_by_key(closing.live_balances(tables), "account_id", "current_balance")
        for tables in (before, after)
    )
    assert new_balances == old_balances


def test_rerun_does_not_close_cycle_early_after_cutoff_is_clamped_to_month_end(
    warehouse_with,
):
    warehouse = warehouse_with(
        accounts=[account(1)],
        account_statements=[statement(7, date(2024, 5, 31), "0.05")],
    )
    run_at = datetime(2024, 7, 30, 23)
    closing.close_statements(warehouse, run_at)
    closing.close_statements(warehouse, run_at)
    new_statements_df = warehouse.tables().appended(STATEMENTS)
    assert collect_by_key(
        new_statements_df,
        "statement_id",
        "cutoff_date",
        "minimum_payment",
        "generated_by",
        "generated_at",
    ) == {8: (date(2024, 6, 30), Decimal("0.01"), "SYSTEM", run_at)}
