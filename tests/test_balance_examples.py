"""Test edge cases in balance, statement and credit risk reports. All expected values are calculated by hand."""

from datetime import date, datetime
from decimal import Decimal

from cardwright.queries import balances, risk, statements
from tests.builders import (
    account,
    block,
    collect_by_key,
    card,
    event,
    person,
    posting,
    statement,
    collect_tuples,
)


def spent(transaction_id, amount, month, day, *time_parts, kind="PUR", **overrides):
    return posting(
        transaction_id,
        amount,
        kind,
        created_at=datetime(2024, month, day, *time_parts),
        **overrides
    )


def test_daily_balances_include_inactive_days_and_reset_at_each_statement(
    spark, extract
):
    input_dir = extract(
        accounts=[
            account(1, created_at=datetime(2024, 5, 30, 23)),
            account(2, created_at=datetime(2024, 7, 1)),
        ],
        account_statements=[
            statement(1, date(2024, 6, 21), 7),
            statement(2, date(2024, 6, 21), 100),
        ],
        card_transactions=[
            spent(1, "0.01", 5, 31, 9, kind="PAY"),
            spent(2, 999, 6, 21),
            spent(3, 30, 6, 30, 23, 59),
        ],
    )
    # June has 20 days at -0.01, nine at 100 and one at 130.
    assert collect_tuples(balances.average_daily_balance(spark, input_dir)) == {
        (1, date(2024, 5, 1), 2, Decimal("-0.01"), 0, Decimal("-0.01")),
        (1, date(2024, 6, 1), 30, Decimal("34.33"), 130, 130),
    }


def test_over_limit_episode_requires_end_of_day_balance_strictly_above_limit(
    spark, extract
):
    input_dir = extract(
        accounts=[account(1, 100), account(2, 0)],
        card_transactions=[
            *[
                spent(1, 100, 1, 5),
                spent(2, 50, 1, 6, 9),
                spent(3, 50, 1, 6, 10, kind="PAY"),
            ],
            *[spent(4, 1, 2, 28), spent(5, 4, 3, 1), spent(6, 5, 3, 3, kind="PAY")],
            *[spent(7, "0.01", 6, 30, 23), spent(8, 500, 1, 5, account_id=2)],
        ],
    )
    assert collect_tuples(balances.over_limit_episodes(spark, input_dir)) == {
        (1, date(2024, 2, 28), date(2024, 3, 2), 4, 5, False),
        (1, date(2024, 6, 30), date(2024, 6, 30), 1, Decimal("0.01"), True),
    }


THREE_STATEMENTS = {
    "account_statements": [
        statement(1, date(2024, 2, 10), 15, opening_balance=5),
        statement(2, date(2024, 3, 10), 32, opening_balance=15),
        statement(3, date(2024, 3, 10), 40, opening_balance=33),
    ],
    "card_transactions": [
        spent(1, 10, 2, 10),
        spent(5, 20, 2, 10, 0, 0, 0, 1),
        spent(3, 3, 3, 10, kind="REV"),
        spent(4, 99, 3, 10, kind="ADJ"),
        spent(2, 99, 3, 1, status="CAN"),
        spent(6, 99, 3, 10, 0, 0, 1),
    ],
}


def test_midnight_posting_is_last_line_of_first_statement_for_that_day(spark, extract):
    lines_df = statements.statement_lines(spark, extract(**THREE_STATEMENTS))
    assert collect_by_key(
        lines_df,
        "transaction_id",
        "statement_id",
        "line_no",
        "signed_amount",
        "running_balance",
    ) == {
        1: (1, 1, 10, 15),
        5: (2, 1, 20, 35),
        3: (2, 2, -3, 32),
        4: (2, 3, 0, 32),
    }


def test_statement_with_repeated_cutoff_reconciles_against_zero_activity(
    spark, extract
):
    assert collect_tuples(
        statements.statement_reconciliation(spark, extract(**THREE_STATEMENTS))
    ) == {
        (2, 1, date(2024, 3, 10), 17, 0, 0, True),
        (3, 1, date(2024, 3, 10), 0, 1, 7, False),
    }


def test_restatement_preserves_first_statement_and_propagates_corrections(
    spark, extract
):
    deletes = [
        event(txn_id, "TRANSACTION_DELETE", transaction_id=txn_id) for txn_id in (1, 3)
    ]
    restated_df = statements.restate_statements(
        spark, extract(**THREE_STATEMENTS, office_events=deletes)
    )
    assert collect_by_key(
        restated_df,
        "statement_id",
        "opening_balance",
        "closing_balance",
        "closing_difference",
        "changed",
    ) == {
        1: (5, 15, 0, False),
        2: (15, 35, 3, True),
        3: (35, 35, -5, True),
    }


def test_minimum_payment_is_on_time_through_end_of_due_date(spark, extract):
    def make_statement(month, minimum_payment=10, due_date=None):
        due_date = due_date or date(2024, month, 16)
        return statement(
            month,
            date(2024, month, 1),
            100,
            minimum_payment=minimum_payment,
            payment_due_date=due_date,
        )

    input_dir = extract(
        account_statements=[
            make_statement(1),
            make_statement(2),
            make_statement(3, 0),
            make_statement(4),
            make_statement(5),
            make_statement(6, due_date=date(2024, 7, 1)),
        ],
        card_transactions=[
            spent(1, 10, 1, 16, 23, 59, 59, kind="PAY"),
            *[
                spent(2, 10, 2, 1, kind="PAY"),
                spent(3, 10, 2, 17, kind="PAY"),
                spent(4, 10, 2, 5, kind="REV"),
            ],
            spent(5, "9.99", 4, 2, kind="PAY"),
            spent(6, 25, 5, 2, kind="PAY"),
        ],
    )
    delinquency_df = statements.minimum_payment_delinquency(spark, input_dir)
    assert collect_by_key(
        delinquency_df, "statement_id", "paid", "shortfall", "missed", "missed_in_a_row"
    ) == {
        1: (10, 0, False, 0),
        2: (0, 10, True, 1),
        4: (Decimal("9.99"), Decimal("0.01"), True, 2),
        5: (25, 0, False, 0),
    }


def test_balance_aging_allocates_debt_to_most_recent_charges(spark, extract):
    input_dir = extract(
        accounts=[account(1), account(2), account(3), account(4, account_type="SAV")],
        account_statements=[
            statement(account_id, date(2024, 1, 1), 70, account_id=account_id)
            for account_id in (2, 4)
        ],
        card_transactions=[
            # These postings are -4, 30, 31, 90 and 91 days old.
            *[
                spent(1, 1, 7, 5),
                spent(2, 2, 6, 1),
                spent(3, 4, 5, 31, 23),
                spent(4, 8, 4, 2),
                spent(5, 16, 4, 1),
            ],
            *[spent(6, 10, 6, 20, kind="PAY"), spent(7, 5, 6, 20, account_id=2)],
        ],
    )
    assert collect_tuples(risk.balance_aging(spark, input_dir)) == {
        (1, 21, 3, 4, 8, 6),
        (2, 75, 5, 0, 0, 70),
    }


def test_risk_bands_use_rounded_utilization(spark, extract):
    closing_balances = {1: ["699.94", "699.95", "899.95"], 2: [-5, 0], 3: [0, 900]}
    input_dir = extract(
        accounts=[account(1), account(2), account(3, None)],
        account_statements=[
            statement(
                10 * account_id + month,
                date(2024, month, 10),
                closing_balance,
                account_id=account_id,
            )
            for account_id, account_balances in closing_balances.items()
            for month, closing_balance in enumerate(account_balances, 1)
        ],
    )
    assert collect_tuples(risk.risk_band_migration(spark, input_dir)) == {
        (date(2024, 2, 1), "LOW", "MEDIUM", 1, Decimal("699.95"), 0.5),
        (date(2024, 2, 1), "LOW", "LOW", 1, 0, 0.5),
        (date(2024, 3, 1), "MEDIUM", "HIGH", 1, Decimal("899.95"), 1.0),
    }


def test_credit_balance_does_not_offset_debt_on_another_account(spark, extract):
    input_dir = extract(
        persons=[person(1)],
        accounts=[
            account(1, 300),
            account(2, None),
            account(3, None, currency="EUR"),
            account(4, person_id=9),
        ],
        cards=[card(1), card(2), card(3), card(4, 2, status="CAN")],
        card_blocks=[block(1, 1, active=False), block(2, 3)],
        card_transactions=[posting(1, 200), posting(2, 500, "PAY", account_id=2)],
    )
    assert collect_tuples(risk.customer_exposure(spark, input_dir)) == {
        (1, "USD", "ACT", 2, 300, 200, Decimal("66.67"), 2),
        (1, "EUR", "ACT", 1, 0, 0, None, 0),
    }


def test_account_is_dormant_after_ninety_days_of_inactivity(spark, extract):
    input_dir = extract(
        accounts=[
            *map(account, (1, 2, 3)),
            account(4, created_at=datetime(2024, 4, 2)),
            account(5, status="INA"),
        ],
        card_transactions=[
            spent(1, 7, 4, 1, 23, 59, kind="PAY"),
            spent(2, 7, 4, 2, kind="ADJ", account_id=2),
            spent(3, 7, 6, 1, status="CAN", account_id=3),
        ],
    )
    assert collect_tuples(risk.dormant_accounts(spark, input_dir)) == {
        (1, 1, datetime(2024, 4, 1, 23, 59), -7),
        (3, 1, None, 0),
    }
