"""Edge case tests for payment, spending and fraud reports. All expected values are calculated by hand."""

import math
from datetime import date

import pytest

from cardwright.queries import authorization, disputes, fraud, spending, tokens
from tests.builders import (
    BINS,
    CREDIT_BIN,
    DEBIT_BIN,
    account,
    at,
    block,
    collect_by_key,
    card,
    card_bin,
    person,
    posting,
    request,
    token,
    collect_tuples,
)

JUNE = date(2024, 6, 1)


def make_fraud_block(block_id, card_id, **values):
    return block(
        block_id, card_id, **{"blocked_by": "FRAUD_DESK", "blocked_at": at(0), **values}
    )


def test_reports_every_control_gap_for_approved_payments(spark, extract):
    data_dir = extract(
        persons=[person(1)],
        accounts=[account(1, 100), account(2, status="BLO", person_id=9)],
        card_bins=[
            card_bin(CREDIT_BIN, "CRD"),
            card_bin(DEBIT_BIN, "DEB", active=False),
        ],
        cards=[
            card(1, expiry_month="06", expiry_year="2024"),
            card(2, expiry_month="05", expiry_year="2024"),
            card(3, 2, expiry_month="13", bin=DEBIT_BIN),
        ],
        terminal_requests=[
            *[request(1, 100, "WIT"), request(2, "100.01", "WIT")],
            *[
                request(3, card_id=2),
                request(4, 101, card_id=2),
                request(5, 5000, "WIT", card_id=3),
            ],
        ],
    )
    assert collect_tuples(
        authorization.authorization_control_gaps(spark, data_dir), "request_id", "gap"
    ) == {
        (2, "CASH_OVER_LIMIT"),
        (3, "CARD_EXPIRED"),
        *(
            (5, gap)
            for gap in (
                "EXPIRY_UNREADABLE",
                "ACCOUNT_INACTIVE",
                "HOLDER_INACTIVE",
                "BIN_INACTIVE",
            )
        ),
    }


def test_latest_mark_request_overwrites_token_including_nulls(spark, extract):
    def make_mark_request(request_id, token_value, minute, **result):
        return request(
            request_id,
            call_type="MARK",
            token=token_value,
            requested_at=at(minute),
            **result,
        )

    existing_result = {
        "used": True,
        "used_at": at(99),
        "result_approved": True,
        "result_reason": "ok",
    }
    data_dir = extract(
        transaction_tokens=[token("a", **existing_result), token("b")],
        terminal_requests=[
            make_mark_request(3, "a", 20, result_code="OLD"),
            *[
                make_mark_request(1, "a", 30, result_code="TIE"),
                make_mark_request(2, "a", 30, result_code="NEW"),
            ],
            *[
                make_mark_request(4, "B", 1),
                make_mark_request(5, None, 1),
                request(6, token="b"),
            ],
        ],
    )
    assert collect_tuples(tokens.mark_tokens_used(spark, data_dir)) == {
        ("a", 1, None, at(10), True, at(30), None, "NEW", None, None),
        ("b", 1, None, at(10), False, None, None, None, None, None),
    }


def test_reconciles_used_tokens_with_ledger(spark, extract):
    def make_used_token(token_value, approved, txn_id, **values):
        return token(
            token_value,
            **{
                "used": True,
                "result_approved": approved,
                "result_transaction_id": txn_id,
                **values,
            },
        )

    data_dir = extract(
        card_transactions=[posting(1, status="CAN"), posting(2)],
        transaction_tokens=[
            *[
                make_used_token("sound", True, 1, expected_amount=10),
                make_used_token("unused", True, 1, used=False),
                make_used_token("no", False, 9),
            ],
            *[
                make_used_token("lost", True, 9),
                make_used_token("first", True, 2),
                make_used_token("odd", None, 2, card_id=5, expected_amount=11),
            ],
        ],
    )
    assert collect_tuples(
        tokens.token_ledger_reconciliation(spark, data_dir), "token", "finding"
    ) == {
        ("lost", "NO_POSTING"),
        ("first", "SHARED_POSTING"),
        *(
            ("odd", finding)
            for finding in (
                "POSTED_NOT_APPROVED",
                "CARD_DIFFERS",
                "AMOUNT_DIFFERS",
                "SHARED_POSTING",
            )
        ),
    }


def test_retries_are_attributed_to_terminal_of_first_attempt(spark, extract):
    first_attempt = request(
        9,
        None,
        token="a",
        requested_at=at(0),
        raw_payload='{"terminal_id": 5, "atm_id": "ATM-1"}',
    )
    requests = [
        *[
            first_attempt,
            first_attempt,
            request(1, None, token="a", raw_payload='{"terminal_id": "other"}'),
        ],
        request(2, 10, token="a", requested_at=at(seconds=7, microseconds=999_999)),
        *[request(3, token="A", raw_payload='{"atm_id": "ATM-1"'), request(4)],
    ]
    result_df = tokens.terminal_retry_report(spark, extract(terminal_requests=requests))
    assert collect_tuples(result_df) == {
        ("ATM-1", 1, 1, 2, 1, 7),
        ("UNKNOWN", 1, 0, 0, 0, None),
    }


def test_original_rrn_resolves_to_earliest_match_excluding_self(spark, extract):
    ledger = [
        posting(
            1, raw_payload='{"rrn": "007", "original_rrn": "007"}', created_at=at(-9)
        ),
        posting(
            2,
            raw_payload='{"rrn": "\\u003007", "ip": "192.0.2.1", "teller_id": "T", "device_id": "D"}',
        ),
        posting(3, raw_payload='{"rrn": "007"}', created_at=at(-1)),
        posting(4, raw_payload='{"rrn": 7, "original_rrn": "7"}'),
        posting(5),
    ]
    assert collect_tuples(
        disputes.dispute_lookup(spark, extract(card_transactions=ledger))
    ) == {
        (1, "007", "007", None, None, 2, 3),
        (2, "007", None, "T", "192.0.2.1", None, None),
        (3, "007", None, None, None, None, None),
        (4, None, "7", None, None, 0, None),
        (5, *[None] * 6),
    }


def test_duplicate_payload_key_counts_once_with_last_value_type(spark, extract):
    payloads = [
        '{"a": 1, "a": "1"}',
        '{"\\u0061": "x", "b": {"c": 1}}',
        '{"a": null}',
        "{}",
        "[1]",
        '{"a"',
        None,
    ]
    ledger = [
        posting(index, raw_payload=text, created_at=at(-index))
        for index, text in enumerate(payloads)
    ]
    assert collect_tuples(
        disputes.payload_format_drift(spark, extract(card_transactions=ledger))
    ) == {
        (JUNE, "POS", "a", "string", 2, 4, at(-1)),
        (JUNE, "POS", "b", "object", 1, 4, at(-1)),
        (JUNE, "POS", "a", "null", 1, 4, at(-2)),
    }


def test_rollup_distinguishes_unknown_issuers_from_subtotals(spark, extract):
    ledger = [
        posting(1, 10),
        posting(2, 3, "REV"),
        posting(3, 99, "ADJ", card_id=2),
        posting(4, 5, "WIT", card_id=9),
    ]
    data_dir = extract(
        card_bins=BINS,
        cards=[card(1), card(2, bin=DEBIT_BIN)],
        card_transactions=[*ledger, posting(5, status="CAN")],
    )
    assert collect_tuples(spending.issuer_volume_rollup(spark, data_dir)) == {
        (JUNE, "USD", "TYPE", "Testcard", "CRD", 2, 1, 10, 3, 7),
        (JUNE, "USD", "TYPE", "Testcard", "DEB", 1, 1, 0, 0, 0),
        (JUNE, "USD", "TYPE", None, None, 1, 1, 5, 0, 5),
        (JUNE, "USD", "ISSUER", "Testcard", None, 3, 2, 10, 3, 7),
        (JUNE, "USD", "ISSUER", None, None, 1, 1, 5, 0, 5),
        (JUNE, "USD", "TOTAL", None, None, 4, 3, 15, 3, 12),
    }


def test_top_ten_merchants_are_ranked_by_net_spend_then_name(spark, extract):
    sales = [(" café ", 30, "PUR", 1), ("CAFÉ", 5, "PUR", 1), ("Café", 15, "REV", 2)]
    sales += [
        ("REFUND", 1, "REV", 1),
        (" ", 99, "PUR", 1),
        *((name, 10, "PUR", 1) for name in "ÁJIHGFEDCB"),
    ]
    ledger = [
        posting(
            txn_id,
            amount,
            txn_type,
            merchant_name=name,
            card_id=card_id,
            merchant_category="5812",
        )
        for txn_id, (name, amount, txn_type, card_id) in enumerate(sales)
    ]
    result_df = spending.top_merchants(
        spark, extract(card_transactions=[*ledger, posting(99, 500)])
    )
    expected = {1: ("CAFÉ", 20, 2, 1)} | {
        rank: (name, 10, 1, 1) for rank, name in enumerate("BCDEFGHIJ", 2)
    }
    assert (
        collect_by_key(
            result_df,
            "rank_no",
            "merchant",
            "net_spend",
            "purchase_count",
            "card_count",
        )
        == expected
    )


def test_block_interval_includes_start_and_excludes_end(spark, extract):
    data_dir = extract(
        card_blocks=[
            block(2, blocked_at=at(1), unblocked_at=at(3), blocked_by="first"),
            block(1, blocked_at=at(2), blocked_by="second"),
            block(3, active=False),
        ],
        card_transactions=[
            *(posting(n, created_at=at(n)) for n in range(4)),
            posting(9, kind="PAY", created_at=at(2)),
        ],
    )
    result_df = fraud.blocked_card_activity(spark, data_dir)
    actual = collect_by_key(
        result_df, "transaction_id", "block_count", "block_id", "blocked_by"
    )
    assert actual == {1: (1, 2, "first"), 2: (2, 2, "first"), 3: (1, 1, "second")}


def test_impossible_travel_requires_both_distance_and_speed_thresholds(spark, extract):
    def make_equator_txn(txn_id, minute, longitude, **values):
        return posting(
            txn_id, created_at=at(minute), latitude=0, longitude=longitude, **values
        )

    ledger = [
        make_equator_txn(1, 0, 178),
        make_equator_txn(2, 0, -178),
        make_equator_txn(3, 1, 0),
    ]
    ledger += [
        make_equator_txn(4, 2, 90, origin="WEB"),
        make_equator_txn(5, 60, -169),
        make_equator_txn(6, 120, -161),
    ]
    result_df = fraud.impossible_travel(spark, extract(card_transactions=ledger))
    # One degree is 111 km, so the legs are 445 km with no elapsed time, 1,001 km in an hour and 890 km in an hour.
    expected = {5: (2, pytest.approx(6371 * math.radians(9)), 1.0)}
    assert (
        collect_by_key(
            result_df,
            "transaction_id",
            "previous_transaction_id",
            "distance_km",
            "elapsed_hours",
        )
        == expected
    )


def test_velocity_window_excludes_start_and_includes_end(spark, extract):
    purchases = [(0, 1, "SLV"), (60, 2, None), (60, 4, "usa"), (1440, 8, "USA")]
    ledger = [
        posting(txn_id, amount, created_at=at(minute), merchant_country=country)
        for txn_id, (minute, amount, country) in enumerate(purchases)
    ]
    result_df = fraud.card_velocity(
        spark, extract(card_transactions=[*ledger, posting(9, kind="PAY")])
    )
    assert collect_tuples(result_df) == {
        (0, 1, 1, 1, 1, 1),
        (1, 1, 2, 3, 7, 2),
        (2, 1, 2, 3, 7, 2),
        (3, 1, 1, 3, 14, 2),
    }


def test_exposure_window_is_30_days_before_first_fraud_block(spark, extract):
    purchases = [
        (1, "kiosk", at(days=-30)),
        (1, "KIOSK", at(-5)),
        (2, "Kiosk ", at(-1)),
        (3, "KIOSK", at(0)),
    ]
    purchases += [
        (1, "MALL", at(-1)),
        (2, "MALL", at(-1, days=-30)),
        *((card_id, "MALL", at(-1)) for card_id in (4, 5, 6)),
    ]
    other_blocks = [
        make_fraud_block(5, 3, blocked_at=at(9)),
        block(4, 4, blocked_at=at(0)),
    ]
    data_dir = extract(
        card_blocks=[*(make_fraud_block(n, n) for n in (1, 2, 3)), *other_blocks],
        card_transactions=[
            posting(txn_id, card_id=card_id, merchant_name=name, created_at=ts)
            for txn_id, (card_id, name, ts) in enumerate(purchases)
        ],
    )
    # Two of the kiosk's three cards were exposed, compared with two of six overall.
    assert collect_tuples(fraud.common_point_of_purchase(spark, data_dir)) == {
        ("KIOSK", 2, 3, 2.0)
    }


def test_fraud_risk_propagates_only_through_shared_merchants(spark, extract):
    ledger = [
        posting(1),
        posting(2),
        posting(3, card_id=2),
        posting(4, card_id=3, merchant_name="ELSEWHERE"),
    ]
    data_dir = extract(
        card_blocks=[make_fraud_block(1, 1, active=False)],
        card_transactions=[*ledger, posting(5, card_id=3, status="CAN")],
    )
    # The merchant's mean score stays at 0.5, so its cards score 0.85 / 2, plus 0.15 for the flagged card.
    scores_df = fraud.fraud_risk_propagation(spark, data_dir)
    assert collect_by_key(
        scores_df, "card_id", "flagged", "merchant_count", "risk_score"
    ) == {
        1: (True, 1, pytest.approx(0.575)),
        2: (False, 1, pytest.approx(0.425)),
        3: (False, 1, 0.0),
    }
