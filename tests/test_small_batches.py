"""Test that small batches shuffle only the relevant stored rows and produce the same result as a full run."""

import pytest

from cardwright.jobs import cards, duplicates, payments, upkeep
from cardwright.jobs.duplicates import DUPLICATE_LOG
from cardwright.model.tables import CARDS, LEDGER, OFFICE_EVENTS, TERMINAL_REQUESTS
from cardwright.operators import cards as card_operators
from cardwright.operators import duplicates as duplicate_operators
from cardwright.operators import reversals, tokens
from cardwright.sources.tables import MAX_OUTLIER_IDS
from cardwright.sources.warehouse import Warehouse
from tests.builders import (
    BINS,
    CREDIT_BIN,
    NOON,
    account,
    at,
    collect_by_key,
    card,
    merge_changes,
    event,
    create_df,
    person,
    physical_plan,
    posting,
    request,
    collect_tuples,
)


@pytest.fixture
def calls_of(monkeypatch):
    """Provide a function that spies on an operator and returns a list recording each call's arguments."""

    def spy_on(module, name):
        calls, operator = [], getattr(module, name)
        monkeypatch.setattr(
            module, name, lambda *args: calls.append(args) or operator(*args)
        )
        return calls

    return spy_on


def reversal(transaction_id, original_id, **overrides):
    return posting(
        transaction_id,
        kind="REV",
        original_transaction_id=original_id,
        created_by=f"clerk {transaction_id}",
        **overrides,
    )


def test_single_old_redelivery_prefilters_log_by_id(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    max_id = 2 * MAX_OUTLIER_IDS
    with warehouse.batch("log") as batch:
        batch.append("log", spark.range(max_id + 1))

    def filter_unseen(*ids):
        df = spark.range(max_id + 2).where(f"id IN ({', '.join(map(str, ids))})")
        return warehouse.tables().unseen(df, "id", "log")

    narrow_range_df = filter_unseen(max_id, max_id + 1)
    wide_range_df = filter_unseen(3, max_id, max_id + 1)
    assert "LeftSemi" in physical_plan(
        wide_range_df
    ) and "LeftSemi" not in physical_plan(narrow_range_df)
    assert (
        collect_tuples(narrow_range_df)
        == collect_tuples(wide_range_df)
        == {(max_id + 1,)}
    )
    assert filter_unseen(-1).isEmpty()


def test_prior_reversal_filter_is_pushed_down_to_scan(spark, warehouse_with):
    ledger_df = warehouse_with(
        card_transactions=[*map(posting, range(1, 6)), reversal(6, 1), reversal(7, 4)]
    ).read(LEDGER)
    reversal_events = [
        event(n, "TRANSACTION_REVERSE", transaction_id=n, reason="wrong")
        for n in (4, 5)
    ]
    validated_df = reversals.validate_reversals(
        reversals.get_reversal_requests(
            create_df(spark, OFFICE_EVENTS, reversal_events)
        ),
        ledger_df,
    )
    assert "GreaterThanOrEqual(original_transaction_id,4)" in physical_plan(
        validated_df
    )
    assert collect_by_key(validated_df, "event_id", "outcome") == {
        4: "ALREADY_REVERSED",
        5: "REVERSED",
    }


def test_incremental_duplicate_resolution_reads_only_newly_logged_or_reversed_charges(
    spark, warehouse_with, calls_of
):
    duplicate_charges = [
        posting(n, authorization_code="SAME", created_at=at(n)) for n in range(1, 8)
    ]
    cancelled_reversal = reversal(13, 3, status="CAN")
    warehouse = warehouse_with(
        card_transactions=[
            *duplicate_charges[:6],
            reversal(12, 2),
            cancelled_reversal,
            reversal(17, 7),
        ]
    )
    duplicates.log_duplicates(warehouse, NOON)
    duplicates.resolve_duplicates(warehouse)

    # A charge arrives after its own reversal, an old charge is reversed, and a cancelled reversal is restored.
    with warehouse.batch("post") as batch:
        batch.append(
            LEDGER, create_df(spark, LEDGER, [duplicate_charges[6], reversal(14, 4)])
        )
    merge_changes(warehouse, LEDGER, [{**cancelled_reversal, "status": "ACT"}])
    duplicates.log_duplicates(warehouse, NOON)
    calls = calls_of(duplicate_operators, "resolve_duplicates")
    duplicates.resolve_duplicates(warehouse)
    duplicates.resolve_duplicates(warehouse)

    expected_resolved_by = {n: f"clerk {10 + n}" for n in (2, 3, 4, 7)}
    assert collect_by_key(
        warehouse.read(DUPLICATE_LOG), "transaction_id", "resolved_by"
    ) == {**expected_resolved_by, 5: None, 6: None}
    assert [[df.count() for df in call] for call in calls] == [[3, 3], [0, 0]]


def test_card_issuance_reads_only_matching_account_and_cardholder(
    spark, warehouse_with, calls_of
):
    ids = range(1, 30)
    warehouse = warehouse_with(
        persons=[person(n, first_surname=f"No{n}") for n in ids],
        accounts=[account(n, person_id=n) for n in ids],
        cards=[card(n, n) for n in ids],
        card_bins=BINS,
    )
    review_calls, issue_calls = (
        calls_of(card_operators, name)
        for name in ("review_card_requests", "issued_cards")
    )
    # The card number is synthetic test data.
    approval = event(
        1, "CARD_REVIEW", card_request_id=50, pan=f"{CREDIT_BIN}0000000007"
    )
    request_events = [
        event(n, "CARD_REQUEST", card_request_id=n, account_id=7, card_type="CRD")
        for n in (7, 50)
    ]
    for events in ([approval], request_events):
        cards.issue_cards(warehouse, create_df(spark, OFFICE_EVENTS, events))

    outcomes = collect_by_key(
        warehouse.read(cards.REQUEST_OUTCOMES), "card_request_id", "outcome"
    )
    assert outcomes == {7: "ALREADY_ISSUED", 50: "ISSUED"}
    assert collect_tuples(
        warehouse.tables().appended(CARDS), "card_request_id", "cardholder_name"
    ) == {(50, "Ana No7")}
    assert [df.count() for df in (review_calls[-1][2], *issue_calls[-1][1:])] == [
        1,
        1,
        1,
    ]


def test_token_issuance_reads_only_requested_cards(spark, warehouse_with, calls_of):
    warehouse = warehouse_with(cards=list(map(card, range(30))))
    calls = calls_of(tokens, "issue_tokens")
    token_requests = [
        request(n, call_type="TOKEN", card_id=card_id)
        for n, card_id in enumerate([3, 20, 99, None])
    ]
    payments.issue_tokens(
        warehouse, create_df(spark, TERMINAL_REQUESTS, token_requests)
    )
    refusals = collect_by_key(
        warehouse.read(payments.TOKEN_REQUESTS), "request_id", "refusal"
    )
    assert refusals == {0: None, 1: None, 2: "UNKNOWN_CARD", 3: "UNKNOWN_CARD"}
    assert collect_tuples(calls[0][1], "card_id") == {(3,), (20,)}


def test_stream_state_is_compacted_when_patch_count_and_size_reach_thresholds(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    for batch_index in range(2):
        with warehouse.batch("carry") as batch:
            batch.merge(
                "state",
                spark.range(batch_index, batch_index + 2).selectExpr(
                    "id", f"{batch_index} AS turn"
                ),
                key=["id"],
            )
    monkeypatch.setattr(upkeep, "MAX_PATCHES", 2)
    upkeep.run_incremental_maintenance(warehouse)
    assert len(warehouse.tables().layouts["state"].patches) == 2

    monkeypatch.setattr(upkeep, "MAX_PATCH_BYTES", 1)
    upkeep.run_incremental_maintenance(warehouse)
    assert "Exchange" not in physical_plan(warehouse.read("state"))
    assert collect_by_key(warehouse.read("state"), "id", "turn") == {0: 0, 1: 1, 2: 1}
    assert warehouse.tables().changed_in("state") == 2
