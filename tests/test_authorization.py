"""Test authorization against the sequential reference model and at each rule's boundaries."""

import logging
import random
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from cardwright.operators import sequencing
from cardwright.queries import authorization
from tests.builders import (
    BINS,
    DEBIT_BIN,
    account,
    at,
    block,
    collect_by_key,
    card,
    posting,
    request,
    collect_rows,
    statement,
)
from tests.one_by_one import Bank


def test_sequential_decisions_match_reference_model(data):
    bank = Bank(data[1])
    expected = {row["request_id"]: bank.authorize(row) for row in bank.requests}
    assert len({code for code, _ in expected.values()}) == 7
    assert (
        collect_by_key(
            authorization.authorize_sequential(*data),
            "request_id",
            "code",
            "transaction_id",
        )
        == expected
    )


def test_approvals_are_posted_with_account_currency_and_defaults(spark, sample_dir):
    bank, expected = Bank(sample_dir), []
    copied_columns = [
        "card_id",
        "transaction_type",
        "origin",
        "amount",
        "merchant_name",
        "authorization_code",
        "raw_payload",
    ]
    for req in bank.requests:
        if transaction_id := bank.authorize(req)[1]:
            card_account = bank.accounts[bank.cards[req["card_id"]]["account_id"]]
            expected.append(
                {name: req[name] for name in ["request_id", *copied_columns]}
                | {
                    "transaction_id": transaction_id,
                    "account_id": card_account["account_id"],
                    "currency": card_account["currency"],
                }
                | {"status": "ACT", "merchant_country": None, "is_international": False}
                | {"created_by": "SYSTEM", "created_at": req["requested_at"]}
            )
    assert (
        collect_rows(
            authorization.post_approved(spark, sample_dir).orderBy("transaction_id")
        )
        == expected
    )


def test_decline_rates_aggregate_sequential_decisions(spark, awkward_dir):
    bank = Bank(awkward_dir)
    counts = Counter()
    amounts = Counter()
    totals = Counter()
    for req in bank.requests:
        group = (
            req["requested_at"].date(),
            "OTHER" if req["origin"] in (None, "FAX") else req["origin"],
        )
        key = (*group, bank.authorize(req)[0])
        totals[group] += 1
        counts[key] += 1
        amounts[key] += max(req["amount"] or 0, 0)
    expected = {
        (*key, count, amounts[key], count / totals[key[:2]])
        for key, count in counts.items()
    }
    assert {
        tuple(row.values())
        for row in collect_rows(authorization.decline_rates(spark, awkward_dir))
    } == expected


def test_authorization_rule_boundaries(spark, extract):
    duplicate_fields = {"card_id": 7, "authorization_code": "C1"}
    cases = [
        (request(1, 60), "APPROVED"),
        (request(2, "60.01"), "INSUF_LIM"),
        (request(3, 500, "WIT"), "APPROVED"),
        (request(4, 500, card_id=2), "APPROVED"),
        (request(5, 500, card_id=3), "APPROVED"),
        (request(6, card_id=4), "CARD_INACT"),
        (request(7, card_id=5), "CARD_BLK"),
        (request(8, card_id=6), "APPROVED"),
        (request(9, card_id=99), "CARD_NF"),
        (request(10, card_id=None), "CARD_NF"),
        (request(11, **duplicate_fields, requested_at=at(0)), "DUPLICATE"),
        (
            request(12, **duplicate_fields, requested_at=at(5, microseconds=-1)),
            "DUPLICATE",
        ),
        (request(13, **duplicate_fields, requested_at=at(5)), "APPROVED"),
        (request(14, **duplicate_fields, requested_at=at(microseconds=-1)), "APPROVED"),
        (request(15, **duplicate_fields, merchant_name=None), "APPROVED"),
        (request(16, 0), "BAD_INPUT"),
        (request(17, None), "BAD_INPUT"),
        (request(18, 500, origin="FAX"), "INSUF_LIM"),
        (request(19, raw_payload="{} {}"), "BAD_INPUT"),
    ]
    input_dir = extract(
        accounts=[account(1, 100), account(2, None, status="BLO")],
        cards=[
            card(1),
            card(2, bin=DEBIT_BIN),
            card(3, 2),
            card(4, status="BLO"),
            card(5),
            card(6, expiry_year="2020"),
            card(7, 2),
        ],
        card_bins=BINS,
        card_blocks=[block(1, 4), block(2, 5), block(3, 5), block(4, 6, active=False)],
        card_transactions=[
            posting(1, card_id=7, account_id=2, status="CAN"),
            posting(2, 40),
        ],
        terminal_requests=[req for req, _ in cases],
    )
    expected = {req["request_id"]: code for req, code in cases}
    assert (
        collect_by_key(
            authorization.authorize_independent(spark, input_dir), "request_id", "code"
        )
        == expected
    )


def test_declines_do_not_consume_credit_or_start_duplicate_window(spark, extract):
    def make_duplicate(request_id, minute, card_id, amount):
        return request(
            request_id,
            amount,
            card_id=card_id,
            authorization_code="SAME",
            requested_at=at(minute),
        )

    input_dir = extract(
        accounts=[account(1, 100), account(2, 1000), account(3, 100), account(4, 100)],
        cards=[
            card(1),
            card(2),
            card(3, 2),
            card(4, 3),
            card(5, 4),
            card(6, status="CAN"),
        ],
        card_bins=BINS,
        account_statements=[statement(1, date(2024, 12, 1), 0, account_id=4)],
        terminal_requests=[
            *[request(1, 80), request(2, 50, card_id=2), request(3, 20)],
            *[
                make_duplicate(4, 0, 3, 10),
                make_duplicate(5, 4, 3, 10),
                make_duplicate(6, 8, 3, 10),
            ],
            *[make_duplicate(7, 0, 4, 80), make_duplicate(8, 1, 4, 80)],
            *[
                request(9, 80, card_id=5),
                request(10, 80, card_id=5),
                request(11, card_id=6),
            ],
        ],
    )
    reasons = collect_by_key(
        authorization.authorize_sequential(spark, input_dir).where("NOT approved"),
        "request_id",
        "reason",
    )
    assert reasons == {
        2: "Insufficient credit limit",
        5: "Duplicate transaction detected",
        8: "Insufficient credit limit",
        11: "Card is not active: CAN",
    }


def _hovering_at_the_limit(dice, number):
    transaction_type = dice.choice(["PUR", "PUR", "PUR", "PAY"])
    return request(number, Decimal(dice.randint(1, 6000)) / 100, transaction_type)


def _one_long_retry_storm(dice, number):
    return request(
        number,
        1,
        authorization_code="SAME",
        requested_at=at(seconds=7 * number + dice.randint(0, 6)),
    )


def _all_at_one_instant(dice, number):
    code = f"C{dice.randint(1, 30)}"
    return request(
        number,
        20,
        dice.choice(["PUR", "PUR", "PAY"]),
        authorization_code=code,
        requested_at=at(0),
    )


@pytest.mark.parametrize(
    "make_request", [_hovering_at_the_limit, _one_long_retry_storm, _all_at_one_instant]
)
def test_sliced_hot_account_converges_to_reference_decisions(
    slicing_spark, extract, make_request
):
    rng = random.Random(3)
    requests = [make_request(rng, request_id) for request_id in range(1, 131)]
    input_dir = extract(
        accounts=[account(1, 100)],
        cards=[card(1)],
        card_bins=BINS,
        terminal_requests=requests,
    )
    bank = Bank(input_dir)
    expected = {row["request_id"]: bank.authorize(row)[0] for row in bank.requests}
    assert (
        collect_by_key(
            authorization.authorize_sequential(slicing_spark, input_dir),
            "request_id",
            "code",
        )
        == expected
    )


def test_contended_claims_include_only_duplicates_and_near_limit_accounts(spark):
    # Account 1 has exactly enough credit for all its claims, account 2 is a cent short, and account 3 has no limit.
    rows = [
        (1, 1, 40, 60, b"a"),
        (2, 1, 60, 40, b"b"),
        (3, 2, 39, 60, b"c"),
        (4, 2, 59, 40, None),
    ]
    rows += [
        (5, 3, None, 10, b"d"),
        (6, 3, None, 10, b"d"),
        (7, 3, None, 10, b"e"),
        (8, 3, None, 10, None),
    ]
    claims_df = spark.createDataFrame(
        rows, "request_id long, account_id long, ceiling long, spends long, twin binary"
    )
    contended_df = sequencing.get_contended_claims(
        claims_df.selectExpr("*", "false AS vetoed", "account_id AS chain")
    )
    assert set(collect_by_key(contended_df, "request_id", "chain")) == {3, 4, 5, 6}


def test_reprocessing_is_bounded_when_chain_converges_slice_by_slice(
    slicing_spark, caplog
):
    claims_df = slicing_spark.range(300).selectExpr(
        "id AS request_id",
        "1L AS account_id",
        "id * 7000000 AS at",
        "CAST(NULL AS long) AS ceiling",
        "1L AS spends",
    )
    with caplog.at_level(logging.INFO, sequencing.__name__):
        declined_df = sequencing.decide_in_order(
            claims_df.selectExpr("*", "X'01' AS twin", "false AS vetoed")
        )

    assert set(collect_by_key(declined_df, "request_id", "repeats")) == {
        i for i in range(300) if i % 43
    }
    slices_per_iteration = [
        record.args[1]
        for record in caplog.records
        if record.name == sequencing.__name__
    ]
    assert (
        len(slices_per_iteration) <= slices_per_iteration[0] == 12
        and sum(slices_per_iteration) <= 4 * 12
    )
